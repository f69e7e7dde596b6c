-- Measured effect of executed campaigns on labelled stored scores.
WITH last AS (
    SELECT max(month) AS m FROM usage_monthly
),
scores AS (
    SELECT DISTINCT * FROM score_archive WHERE churn_probability IS NOT NULL
),
months AS (
    SELECT DISTINCT snapshot_month AS t FROM scores, last
    WHERE snapshot_month <= CAST(last.m - INTERVAL 2 MONTH AS DATE)
),
base AS (
    SELECT DISTINCT u.sub_id, u.month AS t FROM usage_monthly u JOIN months ON u.month = months.t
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
rows AS (
    SELECT s.snapshot_month, s.model_version, l.churn AS y, c.treatment
    FROM scores s JOIN lab l ON l.sub_id = s.sub_id AND l.t = s.snapshot_month
    JOIN (SELECT DISTINCT * FROM campaigns) c ON c.sub_id = s.sub_id AND c.campaign_month = s.snapshot_month
),
agg AS (
    SELECT snapshot_month, model_version,
           count(*) FILTER (WHERE treatment) AS treated, count(*) FILTER (WHERE NOT treatment) AS holdout,
           avg(y) FILTER (WHERE treatment) AS pt, avg(y) FILTER (WHERE NOT treatment) AS ph
    FROM rows GROUP BY ALL
)
SELECT snapshot_month, model_version, CAST(treated AS BIGINT) AS treated, CAST(holdout AS BIGINT) AS holdout,
       pt AS treated_churn, ph AS holdout_churn, (ph - pt) * 1000 AS prevented_per_1000,
       (ph - pt - 1.96 * sqrt(pt * (1 - pt) / treated + ph * (1 - ph) / holdout)) * 1000 AS ci_low,
       (ph - pt + 1.96 * sqrt(pt * (1 - pt) / treated + ph * (1 - ph) / holdout)) * 1000 AS ci_high,
       CASE WHEN ph <> 0 THEN (ph - pt) / ph END AS save_rate
FROM agg WHERE treated > 0 AND holdout > 0
