-- Randomised campaign outcomes of labellable campaign months.
WITH last AS (
    SELECT max(month) AS m FROM usage_monthly
),
camp AS (
    SELECT DISTINCT c.* FROM campaigns c, last
    WHERE c.campaign_month <= CAST(last.m - INTERVAL 2 MONTH AS DATE)
),
base AS (
    SELECT DISTINCT u.sub_id, u.month AS t FROM usage_monthly u
    WHERE u.month IN (SELECT campaign_month FROM camp)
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
),
frame AS (
    SELECT c.campaign_month, c.sub_id, CAST(c.treatment AS INTEGER) AS t, l.churn AS y, c.offer
    FROM camp c JOIN lab l ON l.sub_id = c.sub_id AND l.t = c.campaign_month
)
SELECT * FROM frame
