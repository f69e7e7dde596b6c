-- Plans of every scoring run under the assumed save rate and the one measured on earlier campaigns.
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
),
scores AS (
    SELECT DISTINCT * FROM score_archive WHERE churn_probability IS NOT NULL
),
evidence AS (
    SELECT m.snapshot_month, count(f.sub_id) AS evidence_rows,
           avg(f.y) FILTER (WHERE f.t = 0) AS h, avg(f.y) FILTER (WHERE f.t = 1) AS tr
    FROM (SELECT DISTINCT snapshot_month FROM scores) m
    LEFT JOIN frame f ON f.campaign_month + INTERVAL 2 MONTH <= m.snapshot_month
    GROUP BY m.snapshot_month
),
rated AS (
    SELECT s.*, e.evidence_rows, CASE WHEN h <> 0 THEN (h - tr) / h END AS save_rate
    FROM scores s JOIN evidence e USING (snapshot_month)
),
nets AS (
    SELECT *, CAST(churn_probability AS DOUBLE) * 0.15 * 0.55 * arpu_3m * 6 - 11.0 AS planned,
           CAST(churn_probability AS DOUBLE) * save_rate * 0.55 * arpu_3m * 6 - 11.0 AS calibrated
    FROM rated
)
SELECT snapshot_month, model_version, evidence_rows, save_rate,
       count(*) FILTER (WHERE planned > 0 AND (uplift IS NULL OR uplift > 0)) AS planned_targets,
       coalesce(sum(planned) FILTER (WHERE planned > 0 AND (uplift IS NULL OR uplift > 0)), 0) AS planned_net,
       CASE WHEN save_rate IS NOT NULL THEN count(*) FILTER (WHERE calibrated > 0 AND (uplift IS NULL OR uplift > 0))
       END AS calibrated_targets,
       CASE WHEN save_rate IS NOT NULL THEN
           coalesce(sum(calibrated) FILTER (WHERE calibrated > 0 AND (uplift IS NULL OR uplift > 0)), 0)
       END AS calibrated_net
FROM nets GROUP BY snapshot_month, model_version, evidence_rows, save_rate
