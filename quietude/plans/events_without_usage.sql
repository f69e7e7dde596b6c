-- Top-up months without a usage row for the subscriber.
WITH r AS (
    SELECT sub_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS recharges, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM recharges) GROUP BY ALL
)
SELECT r.sub_id, r.month, CAST(r.recharges AS BIGINT) AS recharges, r.amount
FROM r WHERE NOT EXISTS (SELECT 1 FROM usage_monthly u WHERE u.sub_id = r.sub_id AND u.month = r.month)
