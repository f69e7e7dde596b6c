-- Rows and first/last value of the time column per canonical table.
SELECT 'subscribers' AS table_name, count(*) AS rows, NULL AS first, NULL AS last FROM subscribers
UNION ALL
SELECT 'usage_monthly', count(*), strftime(min(month), '%Y-%m-%d'), strftime(max(month), '%Y-%m-%d') FROM usage_monthly
UNION ALL
SELECT 'recharges', count(*),
       CASE WHEN microsecond(min(ts)) % 1000000 = 0 THEN strftime(min(ts), '%Y-%m-%d %H:%M:%S')
            ELSE rtrim(strftime(min(ts), '%Y-%m-%d %H:%M:%S.%f'), '0') END,
       CASE WHEN microsecond(max(ts)) % 1000000 = 0 THEN strftime(max(ts), '%Y-%m-%d %H:%M:%S')
            ELSE rtrim(strftime(max(ts), '%Y-%m-%d %H:%M:%S.%f'), '0') END
FROM recharges
UNION ALL
SELECT 'network_market', count(*), strftime(min(month), '%Y-%m-%d'), strftime(max(month), '%Y-%m-%d') FROM network_market
UNION ALL
SELECT 'contacts', count(*), NULL, NULL FROM contacts
UNION ALL
SELECT 'campaigns', count(*), NULL, NULL FROM campaigns
