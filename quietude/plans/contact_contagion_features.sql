-- Contact-graph contagion at the latest labellable cutoff T (status from usage months T-3..T).
WITH params AS (
    SELECT CAST(max(month) - INTERVAL 2 MONTH AS DATE) AS t FROM usage_monthly
),
status AS (
    SELECT u.sub_id AS id,
           bool_or(u.month >= CAST(p.t - INTERVAL 1 MONTH AS DATE)) AS recent,
           bool_or(u.month <= CAST(p.t - INTERVAL 2 MONTH AS DATE)) AS earlier,
           bool_or(u.month = p.t) AS active_now
    FROM usage_monthly u, params p
    WHERE u.month BETWEEN CAST(p.t - INTERVAL 3 MONTH AS DATE) AND p.t
    GROUP BY u.sub_id
),
base AS (
    SELECT DISTINCT u.sub_id FROM usage_monthly u, params p WHERE u.month = p.t
),
edges AS (
    SELECT DISTINCT sub_id, contact_id, minutes FROM contacts
),
per_sub AS (
    SELECT e.sub_id,
           count(*) AS n,
           count(*) FILTER (WHERE s.active_now) AS active,
           count(*) FILTER (WHERE s.earlier AND NOT s.recent) AS gone,
           sum(e.minutes) AS minutes,
           coalesce(sum(e.minutes) FILTER (WHERE s.earlier AND NOT s.recent), 0) AS gone_minutes
    FROM edges e LEFT JOIN status s ON s.id = e.contact_id
    GROUP BY e.sub_id
)
SELECT b.sub_id,
       CAST(p.n AS BIGINT) AS contacts_n,
       p.active / p.n AS contacts_active_share,
       CAST(p.gone AS BIGINT) AS contacts_gone_n,
       CASE WHEN p.minutes <> 0 THEN p.gone_minutes / p.minutes END AS contacts_gone_share
FROM base b LEFT JOIN per_sub p ON p.sub_id = b.sub_id
