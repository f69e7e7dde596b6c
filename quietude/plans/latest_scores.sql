-- Scores of the most recent scoring month.
WITH scores AS (
    SELECT DISTINCT * FROM score_archive
)
SELECT sub_id, model_version, churn_probability, uplift, arpu_3m, division
FROM scores WHERE snapshot_month = (SELECT max(snapshot_month) FROM scores)
