-- Values outside their inclusive numeric bounds, per column; error above 0.1 % of rows.
WITH c AS (
    SELECT 'subscribers' AS table_name, 'age' AS column_name, count(*) FILTER (WHERE age < 10 OR age > 100) AS cnt, count(*) AS n FROM subscribers
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'voice_min' AS column_name, count(*) FILTER (WHERE voice_min < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'onnet_min' AS column_name, count(*) FILTER (WHERE onnet_min < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'rival_a_min' AS column_name, count(*) FILTER (WHERE rival_a_min < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'rival_b_min' AS column_name, count(*) FILTER (WHERE rival_b_min < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'rival_c_min' AS column_name, count(*) FILTER (WHERE rival_c_min < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'data_mb' AS column_name, count(*) FILTER (WHERE data_mb < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'revenue' AS column_name, count(*) FILTER (WHERE revenue < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'sms_cnt' AS column_name, count(*) FILTER (WHERE sms_cnt < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'data_pack_cnt' AS column_name, count(*) FILTER (WHERE data_pack_cnt < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'emergency_loan_cnt' AS column_name, count(*) FILTER (WHERE emergency_loan_cnt < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'complaint_cnt' AS column_name, count(*) FILTER (WHERE complaint_cnt < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'data_speed_mbps' AS column_name, count(*) FILTER (WHERE data_speed_mbps < 0) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'days_active' AS column_name, count(*) FILTER (WHERE days_active < 1 OR days_active > 31) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'last_active_day' AS column_name, count(*) FILTER (WHERE last_active_day < 1 OR last_active_day > 31) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'usage_monthly' AS table_name, 'drop_call_rate' AS column_name, count(*) FILTER (WHERE drop_call_rate < 0 OR drop_call_rate > 1) AS cnt, count(*) AS n FROM usage_monthly
    UNION ALL
    SELECT 'recharges' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount < 0.01) AS cnt, count(*) AS n FROM recharges
    UNION ALL
    SELECT 'network_market' AS table_name, 'avg_drop_call_rate' AS column_name, count(*) FILTER (WHERE avg_drop_call_rate < 0 OR avg_drop_call_rate > 1) AS cnt, count(*) AS n FROM network_market
    UNION ALL
    SELECT 'contacts' AS table_name, 'minutes' AS column_name, count(*) FILTER (WHERE minutes < 0) AS cnt, count(*) AS n FROM contacts
)
SELECT table_name, column_name, 'out_of_range' AS "check",
       CASE WHEN cnt / n > 0.001 THEN 'error' ELSE 'warning' END AS severity, CAST(cnt AS BIGINT) AS count
FROM c WHERE cnt > 0
