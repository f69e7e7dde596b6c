-- Regional context per division at the latest labellable cutoff T, lookback T-2..T.
WITH params AS (
    SELECT CAST(max(month) - INTERVAL 2 MONTH AS DATE) AS t FROM usage_monthly
),
monthly AS (
    SELECT division, month, avg(avg_drop_call_rate) AS rate,
           bool_or(network_outage) AS outage, bool_or(competitor_promo) AS promo
    FROM (SELECT DISTINCT * FROM network_market)
    GROUP BY division, month
),
lb AS (
    SELECT m.*, (year(p.t) * 12 + month(p.t)) - (year(m.month) * 12 + month(m.month)) AS k
    FROM monthly m, params p
    WHERE m.month BETWEEN CAST(p.t - INTERVAL 2 MONTH AS DATE) AND p.t
)
SELECT division,
       max(rate) FILTER (WHERE k = 0) AS div_drop_rate_m0,
       max(rate) FILTER (WHERE k = 0) - avg(rate) FILTER (WHERE k > 0) AS div_drop_rate_change,
       max(CAST(outage AS INTEGER)) FILTER (WHERE k = 0) AS div_outage_m0,
       max(CAST(promo AS INTEGER)) FILTER (WHERE k = 0) AS competitor_promo_m0,
       CAST(count(*) FILTER (WHERE promo) AS INTEGER) AS competitor_promo_lb
FROM lb
GROUP BY division
