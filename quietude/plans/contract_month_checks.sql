-- Missing calendar months inside each monthly table's range; usage row-count jumps over 25 %.
WITH um AS (
    SELECT month, count(*) AS rows FROM usage_monthly WHERE month IS NOT NULL GROUP BY month
),
nm AS (
    SELECT month, count(*) AS rows FROM network_market WHERE month IS NOT NULL GROUP BY month
),
gaps AS (
    SELECT 'usage_monthly' AS table_name,
           (year(max(month)) * 12 + month(max(month))) - (year(min(month)) * 12 + month(min(month))) + 1 - count(*) AS cnt
    FROM um
    UNION ALL
    SELECT 'network_market',
           (year(max(month)) * 12 + month(max(month))) - (year(min(month)) * 12 + month(min(month))) + 1 - count(*)
    FROM nm
),
jumps AS (
    SELECT month, rows, lag(rows) OVER (ORDER BY month) AS prev, count(*) OVER () AS months FROM um
)
SELECT table_name, 'month' AS column_name, 'month_gap' AS "check", 'warning' AS severity,
       CAST(cnt AS BIGINT) AS count, CAST(NULL AS DATE) AS month
FROM gaps WHERE cnt > 0
UNION ALL
SELECT 'usage_monthly', 'month', 'volume_jump', 'warning', CAST(rows AS BIGINT), month
FROM jumps WHERE months >= 3 AND prev IS NOT NULL AND abs(rows / prev - 1) > 0.25
