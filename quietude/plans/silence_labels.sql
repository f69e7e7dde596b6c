-- Silence label at the latest labellable cutoff T: 1 when no usage row and no top-up in T+1..T+2.
WITH params AS (
    SELECT CAST(max(month) - INTERVAL 2 MONTH AS DATE) AS t FROM usage_monthly
),
base AS (
    SELECT DISTINCT u.sub_id FROM usage_monthly u, params p WHERE u.month = p.t
),
alive AS (
    SELECT u.sub_id FROM usage_monthly u, params p
    WHERE u.month > p.t AND u.month <= CAST(p.t + INTERVAL 2 MONTH AS DATE)
    UNION
    SELECT r.sub_id FROM recharges r, params p
    WHERE r.ts >= CAST(p.t + INTERVAL 1 MONTH AS TIMESTAMP)
      AND r.ts < CAST(p.t + INTERVAL 3 MONTH AS TIMESTAMP)
)
SELECT b.sub_id, p.t AS snapshot_month,
       CAST(CASE WHEN a.sub_id IS NULL THEN 1 ELSE 0 END AS INTEGER) AS churn
FROM base b CROSS JOIN params p LEFT JOIN alive a ON a.sub_id = b.sub_id
