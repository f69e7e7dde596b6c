-- Rival-network share of voice minutes at the latest labellable cutoff.
WITH params AS (
    SELECT CAST(max(month) - INTERVAL 2 MONTH AS DATE) AS t FROM usage_monthly
),
lb AS (
    SELECT u.*, rival_a_min + rival_b_min + rival_c_min AS rival,
           (year(p.t) * 12 + month(p.t)) - (year(u.month) * 12 + month(u.month)) AS k
    FROM (SELECT DISTINCT * FROM usage_monthly) u, params p
    WHERE u.month BETWEEN CAST(p.t - INTERVAL 2 MONTH AS DATE) AND p.t
),
agg AS (
    SELECT sub_id,
        coalesce(sum(rival) FILTER (WHERE k = 0), 0) / (coalesce(sum(voice_min) FILTER (WHERE k = 0), 0) + 1) AS rival_share_m0,
        coalesce(sum(rival) FILTER (WHERE k = 1), 0) / (coalesce(sum(voice_min) FILTER (WHERE k = 1), 0) + 1) AS rival_share_m1,
        coalesce(sum(rival) FILTER (WHERE k = 2), 0) / (coalesce(sum(voice_min) FILTER (WHERE k = 2), 0) + 1) AS rival_share_m2,
        coalesce(sum(rival_a_min), 0) AS a,
        coalesce(sum(rival_b_min), 0) AS b,
        coalesce(sum(rival_c_min), 0) AS c
    FROM lb
    GROUP BY sub_id
    HAVING count(*) FILTER (WHERE k = 0) > 0
)
SELECT sub_id, rival_share_m0, rival_share_m1, rival_share_m2,
       rival_share_m0 - (rival_share_m1 + rival_share_m2) / 2 AS rival_share_trend,
       CASE WHEN a + b + c <= 0 THEN NULL
            WHEN a >= b AND a >= c THEN 'rival_a'
            WHEN b >= c THEN 'rival_b'
            ELSE 'rival_c' END AS top_rival,
       greatest(a, b, c) / (a + b + c + 1e-6) AS top_rival_share
FROM agg
