-- Churners prevented per 1,000 in the top 10 % and 30 % by each ranking.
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
    SELECT DISTINCT * FROM score_archive WHERE churn_probability IS NOT NULL AND uplift IS NOT NULL
),
uf AS (
    SELECT f.campaign_month, s.model_version, f.sub_id, f.t, f.y, 0.55 * s.arpu_3m * 6 AS value,
           CAST(s.churn_probability AS DOUBLE) AS risk, CAST(s.uplift AS DOUBLE) AS uplift,
           CASE WHEN s.uplift > 0 THEN CAST(s.churn_probability AS DOUBLE) ELSE -1 END AS guarded,
           CAST(s.churn_probability AS DOUBLE) * (0.55 * s.arpu_3m * 6) AS risk_value,
           CAST(s.uplift AS DOUBLE) * (0.55 * s.arpu_3m * 6) AS uplift_value,
           CASE WHEN s.uplift > 0 THEN CAST(s.churn_probability AS DOUBLE) * (0.55 * s.arpu_3m * 6) ELSE -1 END AS guarded_value
    FROM frame f JOIN scores s ON s.sub_id = f.sub_id AND s.snapshot_month = f.campaign_month
),
long AS (
    UNPIVOT (SELECT campaign_month, model_version, sub_id, t, y, value, risk, uplift, guarded FROM uf)
    ON risk, uplift, guarded INTO NAME ranking VALUE score
),
sc AS (
    SELECT *,
        row_number() OVER w AS pos,
        sum(t) OVER w AS nt, sum(1 - t) OVER w AS nc,
        sum(y * t) OVER w AS ct, sum(y * (1 - t)) OVER w AS cc,
        sum(y * t * value) OVER w AS lt, sum(y * (1 - t) * value) OVER w AS lc,
        count(*) OVER (PARTITION BY campaign_month, model_version, ranking) AS n
    FROM long
    WINDOW w AS (PARTITION BY campaign_month, model_version, ranking ORDER BY score DESC, sub_id
                 ROWS UNBOUNDED PRECEDING)
),
grid AS (
    SELECT DISTINCT campaign_month, model_version, ranking, n, g.point,
           CAST(floor((g.point - 1) * (n - 1) / 199) + 1 AS BIGINT) AS pos
    FROM sc, range(1, 201) g(point)
),
ks AS (
    SELECT DISTINCT campaign_month, model_version, ranking, n, s.share_pct,
           CAST(greatest(1, floor(n * s.share_pct / 100)) AS BIGINT) AS pos
    FROM sc, (VALUES (10), (30)) s(share_pct)
)
SELECT k.campaign_month, k.model_version, k.ranking, CAST(k.share_pct AS INTEGER) AS share_pct, k.pos AS k,
       CASE WHEN s.nt > 0 AND s.nc > 0 THEN (s.cc / s.nc - s.ct / s.nt) * 1000 ELSE 0 END AS prevented
FROM ks k JOIN sc s USING (campaign_month, model_version, ranking, pos)
