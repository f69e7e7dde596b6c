-- Lookback usage features at the latest labellable cutoff (latest usage month minus two).
WITH params AS (
    SELECT CAST(max(month) - INTERVAL 2 MONTH AS DATE) AS t FROM usage_monthly
),
lb AS (
    SELECT u.*, (year(p.t) * 12 + month(p.t)) - (year(u.month) * 12 + month(u.month)) AS k, p.t
    FROM (SELECT DISTINCT * FROM usage_monthly) u, params p
    WHERE u.month BETWEEN CAST(p.t - INTERVAL 2 MONTH AS DATE) AND p.t
),
agg AS (
    SELECT sub_id, any_value(t) AS t,
        count(*) AS months_active_lb,
        CAST(coalesce(sum(revenue) FILTER (WHERE k = 0), 0) AS DOUBLE) AS revenue_m0,
        CAST(coalesce(sum(revenue) FILTER (WHERE k = 1), 0) AS DOUBLE) AS revenue_m1,
        CAST(coalesce(sum(revenue) FILTER (WHERE k = 2), 0) AS DOUBLE) AS revenue_m2,
        CAST(coalesce(sum(revenue), 0) AS DOUBLE) / 3.0 AS revenue_avg3m,
        CAST(coalesce(sum(voice_min) FILTER (WHERE k = 0), 0) AS DOUBLE) AS voice_min_m0,
        CAST(coalesce(sum(voice_min) FILTER (WHERE k = 1), 0) AS DOUBLE) AS voice_min_m1,
        CAST(coalesce(sum(voice_min) FILTER (WHERE k = 2), 0) AS DOUBLE) AS voice_min_m2,
        CAST(coalesce(sum(voice_min), 0) AS DOUBLE) / 3.0 AS voice_min_avg3m,
        CAST(coalesce(sum(onnet_min) FILTER (WHERE k = 0), 0) AS DOUBLE) AS onnet_min_m0,
        CAST(coalesce(sum(onnet_min) FILTER (WHERE k = 1), 0) AS DOUBLE) AS onnet_min_m1,
        CAST(coalesce(sum(onnet_min) FILTER (WHERE k = 2), 0) AS DOUBLE) AS onnet_min_m2,
        CAST(coalesce(sum(onnet_min), 0) AS DOUBLE) / 3.0 AS onnet_min_avg3m,
        CAST(coalesce(sum(data_mb) FILTER (WHERE k = 0), 0) AS DOUBLE) AS data_mb_m0,
        CAST(coalesce(sum(data_mb) FILTER (WHERE k = 1), 0) AS DOUBLE) AS data_mb_m1,
        CAST(coalesce(sum(data_mb) FILTER (WHERE k = 2), 0) AS DOUBLE) AS data_mb_m2,
        CAST(coalesce(sum(data_mb), 0) AS DOUBLE) / 3.0 AS data_mb_avg3m,
        CAST(coalesce(sum(sms_cnt) FILTER (WHERE k = 0), 0) AS BIGINT) AS sms_cnt_m0,
        CAST(coalesce(sum(sms_cnt) FILTER (WHERE k = 1), 0) AS BIGINT) AS sms_cnt_m1,
        CAST(coalesce(sum(sms_cnt) FILTER (WHERE k = 2), 0) AS BIGINT) AS sms_cnt_m2,
        CAST(coalesce(sum(sms_cnt), 0) AS DOUBLE) / 3.0 AS sms_cnt_avg3m,
        CAST(coalesce(sum(days_active) FILTER (WHERE k = 0), 0) AS BIGINT) AS days_active_m0,
        CAST(coalesce(sum(days_active) FILTER (WHERE k = 1), 0) AS BIGINT) AS days_active_m1,
        CAST(coalesce(sum(days_active) FILTER (WHERE k = 2), 0) AS BIGINT) AS days_active_m2,
        CAST(coalesce(sum(days_active), 0) AS DOUBLE) / 3.0 AS days_active_avg3m,
        CAST(coalesce(sum(data_pack_cnt) FILTER (WHERE k = 0), 0) AS BIGINT) AS data_pack_cnt_m0,
        CAST(coalesce(sum(data_pack_cnt) FILTER (WHERE k = 1), 0) AS BIGINT) AS data_pack_cnt_m1,
        CAST(coalesce(sum(data_pack_cnt) FILTER (WHERE k = 2), 0) AS BIGINT) AS data_pack_cnt_m2,
        CAST(coalesce(sum(data_pack_cnt), 0) AS DOUBLE) / 3.0 AS data_pack_cnt_avg3m,
        CAST(coalesce(sum(emergency_loan_cnt) FILTER (WHERE k = 0), 0) AS BIGINT) AS emergency_loan_cnt_m0,
        CAST(coalesce(sum(emergency_loan_cnt) FILTER (WHERE k = 1), 0) AS BIGINT) AS emergency_loan_cnt_m1,
        CAST(coalesce(sum(emergency_loan_cnt) FILTER (WHERE k = 2), 0) AS BIGINT) AS emergency_loan_cnt_m2,
        CAST(coalesce(sum(emergency_loan_cnt), 0) AS DOUBLE) / 3.0 AS emergency_loan_cnt_avg3m,
        CAST(coalesce(sum(complaint_cnt) FILTER (WHERE k = 0), 0) AS BIGINT) AS complaint_cnt_m0,
        CAST(coalesce(sum(complaint_cnt) FILTER (WHERE k = 1), 0) AS BIGINT) AS complaint_cnt_m1,
        CAST(coalesce(sum(complaint_cnt) FILTER (WHERE k = 2), 0) AS BIGINT) AS complaint_cnt_m2,
        CAST(coalesce(sum(complaint_cnt), 0) AS DOUBLE) / 3.0 AS complaint_cnt_avg3m,
        avg(drop_call_rate) FILTER (WHERE k = 0) AS drop_call_rate_m0,
        avg(drop_call_rate) AS drop_call_rate_avg3m,
        avg(data_speed_mbps) FILTER (WHERE k = 0) AS data_speed_mbps_m0,
        avg(data_speed_mbps) AS data_speed_mbps_avg3m,
        coalesce(sum(onnet_min), 0) / (coalesce(sum(voice_min), 0) + 1e-6) AS onnet_share,
        max(last_active_day) FILTER (WHERE k = 0) AS last_day
    FROM lb
    GROUP BY sub_id
    HAVING count(*) FILTER (WHERE k = 0) > 0
),
masked AS (
    SELECT a.*,
        CAST((year(a.t) * 12 + month(a.t)) - (year(s.activation_month) * 12 + month(s.activation_month)) AS INTEGER) AS tenure_months
    FROM agg a LEFT JOIN subscribers s ON s.sub_id = a.sub_id
)
SELECT
    sub_id,
    tenure_months,
    months_active_lb,
    revenue_m0,
    CASE WHEN tenure_months >= 1 THEN revenue_m1 END AS revenue_m1,
    CASE WHEN tenure_months >= 2 THEN revenue_m2 END AS revenue_m2,
    revenue_avg3m,
    voice_min_m0,
    CASE WHEN tenure_months >= 1 THEN voice_min_m1 END AS voice_min_m1,
    CASE WHEN tenure_months >= 2 THEN voice_min_m2 END AS voice_min_m2,
    voice_min_avg3m,
    onnet_min_m0,
    CASE WHEN tenure_months >= 1 THEN onnet_min_m1 END AS onnet_min_m1,
    CASE WHEN tenure_months >= 2 THEN onnet_min_m2 END AS onnet_min_m2,
    onnet_min_avg3m,
    data_mb_m0,
    CASE WHEN tenure_months >= 1 THEN data_mb_m1 END AS data_mb_m1,
    CASE WHEN tenure_months >= 2 THEN data_mb_m2 END AS data_mb_m2,
    data_mb_avg3m,
    sms_cnt_m0,
    CASE WHEN tenure_months >= 1 THEN sms_cnt_m1 END AS sms_cnt_m1,
    CASE WHEN tenure_months >= 2 THEN sms_cnt_m2 END AS sms_cnt_m2,
    sms_cnt_avg3m,
    days_active_m0,
    CASE WHEN tenure_months >= 1 THEN days_active_m1 END AS days_active_m1,
    CASE WHEN tenure_months >= 2 THEN days_active_m2 END AS days_active_m2,
    days_active_avg3m,
    data_pack_cnt_m0,
    CASE WHEN tenure_months >= 1 THEN data_pack_cnt_m1 END AS data_pack_cnt_m1,
    CASE WHEN tenure_months >= 2 THEN data_pack_cnt_m2 END AS data_pack_cnt_m2,
    data_pack_cnt_avg3m,
    emergency_loan_cnt_m0,
    CASE WHEN tenure_months >= 1 THEN emergency_loan_cnt_m1 END AS emergency_loan_cnt_m1,
    CASE WHEN tenure_months >= 2 THEN emergency_loan_cnt_m2 END AS emergency_loan_cnt_m2,
    emergency_loan_cnt_avg3m,
    complaint_cnt_m0,
    CASE WHEN tenure_months >= 1 THEN complaint_cnt_m1 END AS complaint_cnt_m1,
    CASE WHEN tenure_months >= 2 THEN complaint_cnt_m2 END AS complaint_cnt_m2,
    complaint_cnt_avg3m,
    drop_call_rate_m0,
    drop_call_rate_avg3m,
    data_speed_mbps_m0,
    data_speed_mbps_avg3m,
    onnet_share,
    CAST(day(last_day(t)) - last_day AS INTEGER) AS days_since_last_activity
FROM masked
