-- Top-up features at the latest labellable cutoff T; E is the last microsecond of T.
WITH params AS (
    SELECT CAST(max(month) - INTERVAL 2 MONTH AS DATE) AS t FROM usage_monthly
),
ends AS (
    SELECT t, CAST(t + INTERVAL 1 MONTH AS TIMESTAMP) - INTERVAL 1 MICROSECOND AS e FROM params
),
base AS (
    SELECT DISTINCT u.sub_id FROM usage_monthly u, params p WHERE u.month = p.t
),
hist AS (
    SELECT DISTINCT r.sub_id, r.ts, r.amount, r.channel, r.received_at
    FROM recharges r, ends WHERE r.ts <= ends.e
),
latest AS (
    SELECT sub_id, max(ts) AS last_ts FROM hist GROUP BY sub_id
),
win AS (
    SELECT h.*, (epoch_us(ends.e) - epoch_us(h.ts)) // 3600000000 AS hours,
           lag(h.ts) OVER (PARTITION BY h.sub_id
                           ORDER BY h.ts, h.amount, h.channel NULLS FIRST, h.received_at) AS prev_ts
    FROM hist h, ends
    WHERE h.ts > ends.e - INTERVAL 90 DAY
),
agg AS (
    SELECT sub_id,
           count(*) AS cnt90, sum(amount) AS amt90,
           count(*) FILTER (WHERE hours <= 720) AS cnt30,
           sum(amount) FILTER (WHERE hours <= 720) AS amt30,
           avg(amount) AS avg_ticket,
           avg(CASE WHEN amount <= 20 THEN 1.0 ELSE 0.0 END) AS small_share,
           avg(((epoch_us(ts) - epoch_us(prev_ts)) // 3600000000) / 24.0) AS mean_gap,
           max(((epoch_us(ts) - epoch_us(prev_ts)) // 3600000000) / 24.0) AS max_gap,
           avg(CASE WHEN channel = 'mfs' THEN 1.0 ELSE 0.0 END) FILTER (WHERE channel IS NOT NULL) AS mfs_share,
           avg(CASE WHEN channel = 'app' THEN 1.0 ELSE 0.0 END) FILTER (WHERE channel IS NOT NULL) AS app_share
    FROM win
    GROUP BY sub_id
),
joined AS (
    SELECT b.sub_id, l.last_ts, a.*, ends.e
    FROM base b CROSS JOIN ends
    LEFT JOIN latest l ON l.sub_id = b.sub_id
    LEFT JOIN agg a ON a.sub_id = b.sub_id
),
filled AS (
    SELECT *,
           CASE WHEN last_ts IS NOT NULL THEN CAST(coalesce(cnt30, 0) AS BIGINT) END AS c30,
           CASE WHEN last_ts IS NOT NULL THEN coalesce(amt30, 0.0) END AS a30,
           CASE WHEN last_ts IS NOT NULL THEN CAST(coalesce(cnt90, 0) AS BIGINT) END AS c90,
           CASE WHEN last_ts IS NOT NULL THEN coalesce(amt90, 0.0) END AS a90
    FROM joined
)
SELECT sub_id,
       ((epoch_us(e) - epoch_us(last_ts)) // 3600000000) / 24.0 AS days_since_recharge,
       c30 AS rch_cnt_30d, a30 AS rch_amt_30d, c90 AS rch_cnt_90d, a90 AS rch_amt_90d,
       avg_ticket AS rch_avg_ticket_90d,
       small_share AS rch_small_ticket_share_90d,
       mean_gap AS rch_mean_gap_days_90d,
       max_gap AS rch_max_gap_days_90d,
       mfs_share AS rch_mfs_share_90d,
       app_share AS rch_app_share_90d,
       (a30 + 1) / ((a90 - a30) / 2 + 1) AS rch_amt_trend
FROM filled
