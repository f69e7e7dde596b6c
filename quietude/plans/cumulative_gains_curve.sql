-- Cumulative gains at 1,000 sampled contact sizes per stored run.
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
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY snapshot_month, model_version ORDER BY p DESC, sub_id) AS pos,
           sum(y) OVER (PARTITION BY snapshot_month, model_version ORDER BY p DESC, sub_id
                        ROWS UNBOUNDED PRECEDING) AS cum_y,
           count(*) OVER (PARTITION BY snapshot_month, model_version) AS n,
           sum(y) OVER (PARTITION BY snapshot_month, model_version) AS npos
    FROM labelled
),
sizes AS (
    SELECT DISTINCT snapshot_month, model_version, n, npos FROM ranked WHERE npos > 0
),
grid AS (
    SELECT s.*, g.point, CAST(floor(g.point * s.n / 999) AS BIGINT) AS m
    FROM sizes s, range(0, 1000) g(point)
)
SELECT g.snapshot_month, g.model_version, CAST(g.point AS INTEGER) AS point,
       g.m / g.n AS contacted_share, coalesce(r.cum_y, 0) / g.npos AS captured_share
FROM grid g LEFT JOIN ranked r
  ON r.snapshot_month = g.snapshot_month AND r.model_version = g.model_version AND r.pos = g.m
