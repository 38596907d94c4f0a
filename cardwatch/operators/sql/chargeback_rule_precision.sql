WITH
-- include: _flagged_ctes
,
-- include: _case_ctes
,
j AS (
  SELECT f.*, c.trans_num IS NOT NULL AS charged
  FROM flagged f LEFT JOIN confirmed c ON f.trans_num = c.trans_num
),
t5 AS (
  SELECT CAST(sum(amount_spike_flag) AS BIGINT) a1, CAST(sum(CASE WHEN amount_spike_flag = 1 AND charged THEN 1 ELSE 0 END) AS BIGINT) h1,
         CAST(sum(max_amount_flag) AS BIGINT) a2, CAST(sum(CASE WHEN max_amount_flag = 1 AND charged THEN 1 ELSE 0 END) AS BIGINT) h2,
         CAST(sum(category_flag) AS BIGINT) a3, CAST(sum(CASE WHEN category_flag = 1 AND charged THEN 1 ELSE 0 END) AS BIGINT) h3,
         CAST(sum(state_flag) AS BIGINT) a4, CAST(sum(CASE WHEN state_flag = 1 AND charged THEN 1 ELSE 0 END) AS BIGINT) h4,
         CAST(sum(velocity_flag) AS BIGINT) a5, CAST(sum(CASE WHEN velocity_flag = 1 AND charged THEN 1 ELSE 0 END) AS BIGINT) h5
  FROM j
),
long AS (
  SELECT 'Amount Spike' AS rule_name, a1 AS total_alerts, h1 AS chargeback_confirmed FROM t5
  UNION ALL SELECT 'Max Amount', a2, h2 FROM t5
  UNION ALL SELECT 'Category', a3, h3 FROM t5
  UNION ALL SELECT 'Geographic anomaly', a4, h4 FROM t5
  UNION ALL SELECT 'Velocity', a5, h5 FROM t5
)
SELECT rule_name, total_alerts, chargeback_confirmed,
       ((20000 * chargeback_confirmed + total_alerts) // (2 * nullif(total_alerts, 0))) / 100.0 AS precision_pct
FROM long
