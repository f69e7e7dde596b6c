-- Distinct ids without a subscriber row (a null id is one orphan value).
WITH c AS (
    SELECT 'usage_monthly' AS table_name, 'sub_id' AS column_name,
           count(*) AS n, count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT sub_id FROM subscribers WHERE sub_id IS NOT NULL)) AS orphans
    FROM (SELECT DISTINCT sub_id AS v FROM usage_monthly)
    UNION ALL
    SELECT 'recharges' AS table_name, 'sub_id' AS column_name,
           count(*) AS n, count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT sub_id FROM subscribers WHERE sub_id IS NOT NULL)) AS orphans
    FROM (SELECT DISTINCT sub_id AS v FROM recharges)
    UNION ALL
    SELECT 'contacts' AS table_name, 'sub_id' AS column_name,
           count(*) AS n, count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT sub_id FROM subscribers WHERE sub_id IS NOT NULL)) AS orphans
    FROM (SELECT DISTINCT sub_id AS v FROM contacts)
    UNION ALL
    SELECT 'contacts' AS table_name, 'contact_id' AS column_name,
           count(*) AS n, count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT sub_id FROM subscribers WHERE sub_id IS NOT NULL)) AS orphans
    FROM (SELECT DISTINCT contact_id AS v FROM contacts)
    UNION ALL
    SELECT 'campaigns' AS table_name, 'sub_id' AS column_name,
           count(*) AS n, count(*) FILTER (WHERE v IS NULL OR v NOT IN (SELECT sub_id FROM subscribers WHERE sub_id IS NOT NULL)) AS orphans
    FROM (SELECT DISTINCT sub_id AS v FROM campaigns)
)
SELECT table_name, column_name, 'orphan_ids' AS "check",
       CASE WHEN orphans / n > 0.001 THEN 'error' ELSE 'warning' END AS severity,
       CAST(orphans AS BIGINT) AS count, orphans / n AS share
FROM c WHERE orphans > 0
