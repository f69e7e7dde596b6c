-- Mean probability and size per tenure band of each scoring run.
WITH scores AS (
    SELECT DISTINCT * FROM score_archive
),
rows AS (
    SELECT s.*, (year(s.snapshot_month) * 12 + month(s.snapshot_month))
              - (year(p.activation_month) * 12 + month(p.activation_month)) AS tenure
    FROM scores s LEFT JOIN subscribers p ON p.sub_id = s.sub_id
    WHERE s.churn_probability IS NOT NULL
)
SELECT snapshot_month, model_version,
       CASE WHEN tenure IS NULL THEN 'unknown' WHEN tenure < 3 THEN '0-2 months' WHEN tenure < 12 THEN '3-11 months'
            WHEN tenure < 36 THEN '1-3 years' ELSE '3+ years' END AS tenure_band,
       count(*) AS subs, avg(CAST(churn_probability AS DOUBLE)) AS mean_p
FROM rows GROUP BY ALL
