-- Expected net value of a retention contact for each stored score (reference economics).
WITH scores AS (
    SELECT DISTINCT * FROM score_archive
)
SELECT sub_id, snapshot_month, model_version, 0.15 * 0.55 * arpu_3m * 6 AS value_if_saved,
       CAST(churn_probability AS DOUBLE) * (0.15 * 0.55 * arpu_3m * 6) - 11.0 AS expected_net
FROM scores
