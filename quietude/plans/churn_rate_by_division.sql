-- Silence rate per division for every usage month T with T + 2 not after the latest usage month.
WITH last AS (
    SELECT max(month) AS m FROM usage_monthly
),
base AS (
    SELECT DISTINCT u.sub_id, u.month AS t FROM usage_monthly u, last
    WHERE u.month <= CAST(last.m - INTERVAL 2 MONTH AS DATE)
),
ev AS (
    SELECT sub_id, month AS m FROM usage_monthly
    UNION
    SELECT sub_id, CAST(date_trunc('month', ts) AS DATE) AS m FROM recharges
),
alive AS (
    SELECT DISTINCT b.sub_id, b.t FROM base b JOIN ev
      ON ev.sub_id = b.sub_id AND ev.m > b.t AND ev.m <= CAST(b.t + INTERVAL 2 MONTH AS DATE)
),
lab AS (
    SELECT b.sub_id, b.t, CASE WHEN a.sub_id IS NULL THEN 1 ELSE 0 END AS churn
    FROM base b LEFT JOIN alive a ON a.sub_id = b.sub_id AND a.t = b.t
)
SELECT lab.t AS snapshot_month, s.division,
       CAST(count(*) AS BIGINT) AS active,
       CAST(sum(lab.churn) AS BIGINT) AS churners,
       sum(lab.churn) / count(*) AS churn_rate
FROM lab LEFT JOIN subscribers s ON s.sub_id = lab.sub_id
GROUP BY lab.t, s.division
