-- Surplus rows per declared key (rows minus distinct keys, nulls equal).
WITH c AS (
    SELECT 'subscribers' AS table_name, 'sub_id' AS column_name,
           (SELECT count(*) FROM subscribers) - (SELECT count(*) FROM (SELECT DISTINCT sub_id FROM subscribers)) AS cnt
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'sub_id,month' AS column_name,
           (SELECT count(*) FROM usage_monthly) - (SELECT count(*) FROM (SELECT DISTINCT sub_id, month FROM usage_monthly)) AS cnt
    UNION ALL
    SELECT 'network_market' AS table_name, 'division,month' AS column_name,
           (SELECT count(*) FROM network_market) - (SELECT count(*) FROM (SELECT DISTINCT division, month FROM network_market)) AS cnt
    UNION ALL
    SELECT 'contacts' AS table_name, 'sub_id,contact_id' AS column_name,
           (SELECT count(*) FROM contacts) - (SELECT count(*) FROM (SELECT DISTINCT sub_id, contact_id FROM contacts)) AS cnt
    UNION ALL
    SELECT 'campaigns' AS table_name, 'campaign_month,sub_id' AS column_name,
           (SELECT count(*) FROM campaigns) - (SELECT count(*) FROM (SELECT DISTINCT campaign_month, sub_id FROM campaigns)) AS cnt
)
SELECT table_name, column_name, 'duplicate_key' AS "check", 'error' AS severity, CAST(cnt AS BIGINT) AS count
FROM c WHERE cnt > 0
