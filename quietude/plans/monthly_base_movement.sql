-- Per calendar month: active, new, returning and lost subscribers from usage rows.
WITH a AS (
    SELECT DISTINCT sub_id, month FROM usage_monthly
),
cal AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM a
),
f AS (
    SELECT sub_id, min(month) AS first_month FROM a GROUP BY sub_id
)
SELECT cal.month,
       (SELECT count(*) FROM a WHERE a.month = cal.month) AS active,
       (SELECT count(*) FROM f WHERE f.first_month = cal.month) AS new,
       (SELECT count(*) FROM a JOIN f USING (sub_id)
         WHERE a.month = cal.month AND f.first_month < cal.month
           AND NOT EXISTS (SELECT 1 FROM a p WHERE p.sub_id = a.sub_id
                           AND p.month = CAST(cal.month - INTERVAL 1 MONTH AS DATE))) AS returning,
       (SELECT count(*) FROM a p WHERE p.month = CAST(cal.month - INTERVAL 1 MONTH AS DATE)
           AND NOT EXISTS (SELECT 1 FROM a c WHERE c.sub_id = p.sub_id AND c.month = cal.month)) AS lost
FROM cal
