-- Equal-frequency calibration bins (20 quantile edges, repeats merged) per stored run.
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
edges AS (
    SELECT snapshot_month, model_version,
           list_sort(list_distinct(quantile_cont(CAST(p AS DOUBLE), [0.0, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4,
               0.45, 0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95, 1.0]))) AS e
    FROM labelled GROUP BY snapshot_month, model_version
),
binned AS (
    SELECT l.*, e.e,
           CAST(greatest(1, len(list_filter(e.e, lambda x: x < CAST(l.p AS DOUBLE)))) AS INTEGER) AS bin
    FROM labelled l JOIN edges e USING (snapshot_month, model_version)
)
SELECT snapshot_month, model_version, bin,
       any_value(e)[bin] AS lower,
       coalesce(any_value(e)[bin + 1], any_value(e)[bin]) AS upper,
       count(*) AS n, avg(CAST(p AS DOUBLE)) AS mean_predicted, avg(CAST(y AS DOUBLE)) AS observed
FROM binned GROUP BY snapshot_month, model_version, bin
