WITH
-- include: _flagged_ctes
,
long AS (
  SELECT rid, name, flag, is_fraud, row_id FROM (
    SELECT row_number() OVER () AS row_id, * FROM flagged
  ) UNPIVOT (flag FOR col IN (amount_spike_flag, max_amount_flag, category_flag, state_flag, velocity_flag))
  JOIN (VALUES ('amount_spike_flag', 1, 'Amount Spike'), ('max_amount_flag', 2, 'Max Amount'),
               ('category_flag', 3, 'Category'), ('state_flag', 4, 'Geographic anomaly'),
               ('velocity_flag', 5, 'Velocity')) AS n(col, rid, name) USING (col)
)
SELECT a.name AS rule_a, b.name AS rule_b,
       CAST(sum(CASE WHEN a.flag = 1 AND b.flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS both_alerts,
       CAST(sum(CASE WHEN a.flag = 1 AND b.flag = 1 AND a.is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS both_fraud,
       CAST(sum(CASE WHEN a.flag = 1 AND b.flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS only_a
FROM long a JOIN long b ON a.row_id = b.row_id AND a.rid < b.rid
GROUP BY a.name, b.name
