-- Ranking and probability quality per stored run on matured labels.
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
labelled AS (
    SELECT s.sub_id, s.snapshot_month, s.model_version, s.churn_probability AS p, l.churn AS y,
           s.arpu_3m AS arpu, s.division
    FROM scores s JOIN lab l ON l.sub_id = s.sub_id AND l.t = s.snapshot_month
),
d AS (
    SELECT snapshot_month, model_version, p, sum(y) AS pos, count(*) - sum(y) AS neg
    FROM labelled GROUP BY snapshot_month, model_version, p
),
c AS (
    SELECT *,
           sum(pos) OVER w AS cpos, sum(neg) OVER w AS cneg,
           sum(pos) OVER g AS npos, sum(neg) OVER g AS nneg
    FROM d
    WINDOW w AS (PARTITION BY snapshot_month, model_version ORDER BY p DESC ROWS UNBOUNDED PRECEDING),
           g AS (PARTITION BY snapshot_month, model_version)
),
t AS (
    SELECT snapshot_month, model_version, any_value(npos) AS npos, any_value(nneg) AS nneg,
           sum(pos * (nneg - cneg + neg / 2.0)) AS auc,
           sum(pos * cpos / (npos * (cpos + cneg))) AS ap,
           max(cpos / npos - cneg / nneg) AS ks
    FROM c GROUP BY snapshot_month, model_version
),
pm AS (
    SELECT snapshot_month, model_version, count(*) AS n, avg(y) AS churn_rate,
           avg((CAST(p AS DOUBLE) - y) * (CAST(p AS DOUBLE) - y)) AS brier,
           -avg(y * ln(q) + (1 - y) * ln(1 - q)) AS log_loss
    FROM (SELECT *, least(greatest(CAST(p AS DOUBLE), 1e-6), 1 - 1e-6) AS q FROM labelled)
    GROUP BY snapshot_month, model_version
)
SELECT pm.snapshot_month, pm.model_version, pm.n, pm.churn_rate,
       CASE WHEN npos > 0 AND nneg > 0 THEN auc / (npos * nneg) END AS roc_auc,
       CASE WHEN npos > 0 AND nneg > 0 THEN ap END AS pr_auc,
       CASE WHEN npos > 0 AND nneg > 0 THEN ks END AS ks,
       pm.brier, pm.log_loss
FROM pm JOIN t USING (snapshot_month, model_version)
