-- Per run and division: size, mean probability, value at risk and targets.
WITH scores AS (
    SELECT DISTINCT * FROM score_archive
),
targets AS (
    SELECT *, CAST(churn_probability AS DOUBLE) * (0.15 * 0.55 * arpu_3m * 6) - 11.0 AS expected_net,
           coalesce(uplift <= 0, false) AS sleeping_dog
    FROM scores WHERE churn_probability IS NOT NULL
),
t2 AS (
    SELECT *, expected_net > 0 AND NOT sleeping_dog AS target FROM targets
)
SELECT snapshot_month, model_version, division, count(*) AS subs, avg(CAST(churn_probability AS DOUBLE)) AS mean_p,
       sum(CAST(churn_probability AS DOUBLE) * arpu_3m * 6) AS value_at_risk,
       count(*) FILTER (WHERE target) AS targets
FROM t2 GROUP BY snapshot_month, model_version, division
