-- Subscribers whose usage months leave holes between the first and the last.
WITH s AS (
    SELECT sub_id, min(month) AS first_month, max(month) AS last_month, count(DISTINCT month) AS m
    FROM usage_monthly GROUP BY sub_id
)
SELECT sub_id, first_month, last_month, CAST(m AS INTEGER) AS active_months,
       CAST((year(last_month) * 12 + month(last_month)) - (year(first_month) * 12 + month(first_month)) + 1 - m AS INTEGER)
           AS missing_months
FROM s
WHERE (year(last_month) * 12 + month(last_month)) - (year(first_month) * 12 + month(first_month)) + 1 > m
