-- Canonical subscriber rows from the wide extract (end of data 2024-06-30).
SELECT mobile_number AS sub_id,
       CAST(date_trunc('month', DATE '2024-06-30' - CAST(aon AS INTEGER)) AS DATE) AS activation_month,
       'circle_' || CAST(circle_id AS VARCHAR) AS division, 'prepaid' AS plan_type
FROM wide_usage
