-- Policy targeting against best size, random targeting and a blanket campaign.
WITH last AS (
    SELECT max(month) AS m FROM usage_monthly
),
scores AS (
    SELECT DISTINCT * FROM score_archive WHERE churn_probability IS NOT NULL
),
months AS (
    SELECT DISTINCT snapshot_month AS t FROM scores, last
    WHERE snapshot_month <= CAST(last.m - INTERVAL 2 MONTH AS DATE)
),
base AS (
    SELECT DISTINCT u.sub_id, u.month AS t FROM usage_monthly u JOIN months ON u.month = months.t
),
ev AS (
    SELECT sub_id, month AS m FROM usage_monthly
    UNION
    SELECT sub_id, CAST(date_trunc('month', ts) AS DATE) AS m FROM recharges
),
alive AS (
    SELECT DISTINCT b.sub_id, b.t FROM base b JOIN ev
      ON ev.sub_id = b.sub_id AND ev.m > b.t AND ev.m <= CAST(b.t + INTERVAL 2 MONTH AS DATE)
),
lab AS (
    SELECT b.sub_id, b.t, CASE WHEN a.sub_id IS NULL THEN 1 ELSE 0 END AS churn
    FROM base b LEFT JOIN alive a ON a.sub_id = b.sub_id AND a.t = b.t
),
labelled AS (
    SELECT s.sub_id, s.snapshot_month, s.model_version, s.churn_probability AS p, l.churn AS y,
           s.arpu_3m AS arpu, s.division
    FROM scores s JOIN lab l ON l.sub_id = s.sub_id AND l.t = s.snapshot_month
),
econ AS (
    SELECT *, 0.15 * 0.55 * arpu * 6 AS value_if_saved,
           CAST(p AS DOUBLE) * (0.15 * 0.55 * arpu * 6) - 11.0 AS expected_net
    FROM labelled
),
curve AS (
    SELECT snapshot_month, model_version,
           row_number() OVER w AS k,
           sum(y * value_if_saved - 11.0) OVER (w ROWS UNBOUNDED PRECEDING) AS profit
    FROM econ
    WINDOW w AS (PARTITION BY snapshot_month, model_version ORDER BY expected_net DESC, sub_id)
    UNION ALL
    SELECT DISTINCT snapshot_month, model_version, 0 AS k, 0.0 AS profit FROM econ
),
per AS (
    SELECT snapshot_month, model_version, count(*) AS base_size,
           count(*) FILTER (WHERE expected_net > 0) AS policy_targets,
           coalesce(sum(y) FILTER (WHERE expected_net > 0), 0) AS reached,
           avg(y * value_if_saved - 11.0) AS per_contact
    FROM econ GROUP BY snapshot_month, model_version
),
best AS (
    SELECT snapshot_month, model_version, max(profit) AS best_profit
    FROM curve GROUP BY snapshot_month, model_version
),
best_k AS (
    SELECT c.snapshot_month, c.model_version, min(c.k) AS best_k
    FROM curve c JOIN best b USING (snapshot_month, model_version)
    WHERE c.profit = b.best_profit GROUP BY ALL
)
SELECT per.snapshot_month, per.model_version, CAST(base_size AS BIGINT) AS base_size,
       CAST(policy_targets AS BIGINT) AS policy_targets, policy_targets / base_size AS policy_target_share,
       c.profit AS policy_profit, CAST(reached AS BIGINT) AS policy_churners_reached,
       CAST(bk.best_k AS BIGINT) AS best_k, b.best_profit,
       per_contact * policy_targets AS random_profit_same_k, per_contact * base_size AS blanket_profit
FROM per
JOIN best b USING (snapshot_month, model_version)
JOIN best_k bk USING (snapshot_month, model_version)
LEFT JOIN curve c ON c.snapshot_month = per.snapshot_month AND c.model_version = per.model_version
                 AND c.k = per.policy_targets
