WITH
-- include: _flagged_ctes
,
long AS (
  SELECT date_trunc('month', CAST(timezone('UTC', trans_date_trans_time) AS DATE)) AS month, col, flag, is_fraud
  FROM flagged UNPIVOT (flag FOR col IN (amount_spike_flag, max_amount_flag, category_flag, state_flag, velocity_flag))
),
g AS (
  SELECT CAST(month AS DATE) AS month, col, CAST(sum(flag) AS BIGINT) AS total_alerts,
         CAST(sum(CASE WHEN flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS confirmed_fraud
  FROM long GROUP BY 1, 2
)
SELECT month, n.rule_name, total_alerts, confirmed_fraud,
       ((20000 * confirmed_fraud + total_alerts) // (2 * nullif(total_alerts, 0))) / 100.0 AS hit_rate_pct
FROM g JOIN (VALUES ('amount_spike_flag', 'Amount Spike'), ('max_amount_flag', 'Max Amount'),
                    ('category_flag', 'Category'), ('state_flag', 'Geographic anomaly'),
                    ('velocity_flag', 'Velocity')) AS n(col, rule_name) USING (col)
