-- Share of numbers active in a month with no usage the next month (wide extract).
WITH w AS (
    SELECT * FROM wide_usage
),
p AS (
    SELECT mobile_number AS sub_id, k, CAST(DATE '2024-03-01' + to_months(k - 1) AS DATE) AS month,
           coalesce(og, 0) + coalesce(ic, 0) AS voice_min, coalesce(onnet, 0) AS onnet,
           coalesce(v2, 0) + coalesce(v3, 0) AS data_mb,
           CAST(coalesce(m2, 0) + coalesce(s2, 0) + coalesce(m3, 0) + coalesce(s3, 0) AS INTEGER) AS data_pack_cnt,
           greatest(coalesce(arpu, 0), 0) AS revenue
    FROM (
        SELECT mobile_number, 1 AS k, total_og_mou_1 AS og, total_ic_mou_1 AS ic, onnet_mou_1 AS onnet, vol_2g_mb_1 AS v2,
               vol_3g_mb_1 AS v3, monthly_2g_1 AS m2, sachet_2g_1 AS s2, monthly_3g_1 AS m3, sachet_3g_1 AS s3, arpu_1 AS arpu FROM w
        UNION ALL
        SELECT mobile_number, 2, total_og_mou_2, total_ic_mou_2, onnet_mou_2, vol_2g_mb_2, vol_3g_mb_2, monthly_2g_2,
               sachet_2g_2, monthly_3g_2, sachet_3g_2, arpu_2 FROM w
        UNION ALL
        SELECT mobile_number, 3, total_og_mou_3, total_ic_mou_3, onnet_mou_3, vol_2g_mb_3, vol_3g_mb_3, monthly_2g_3,
               sachet_2g_3, monthly_3g_3, sachet_3g_3, arpu_3 FROM w
        UNION ALL
        SELECT mobile_number, 4, total_og_mou_4, total_ic_mou_4, onnet_mou_4, vol_2g_mb_4, vol_3g_mb_4, monthly_2g_4,
               sachet_2g_4, monthly_3g_4, sachet_3g_4, arpu_4 FROM w
    )
),
monthly AS (
    SELECT sub_id, month, CAST(voice_min AS DOUBLE) AS voice_min, CAST(least(onnet, voice_min) AS DOUBLE) AS onnet_min,
           CAST(data_mb AS DOUBLE) AS data_mb, data_pack_cnt, CAST(revenue AS DOUBLE) AS revenue
    FROM p WHERE voice_min > 0 OR data_mb > 0
),
cal AS (
    SELECT CAST(DATE '2024-03-01' + to_months(i) AS DATE) AS month FROM range(0, 3) r(i)
),
a AS (
    SELECT DISTINCT sub_id, month FROM monthly
),
per AS (
    SELECT a.month, count(*) AS active,
           count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM a n WHERE n.sub_id = a.sub_id
                                              AND n.month = CAST(a.month + INTERVAL 1 MONTH AS DATE))) AS silent
    FROM a GROUP BY a.month
)
SELECT cal.month, CAST(coalesce(active, 0) AS BIGINT) AS active, CAST(coalesce(silent, 0) AS BIGINT) AS silent,
       CASE WHEN coalesce(active, 0) > 0 THEN silent / active END AS share
FROM cal LEFT JOIN per USING (month)
