WITH
-- include: _flagged_ctes
,
z AS (
  SELECT (CAST(amt AS DOUBLE) - avg_transaction_amount) / nullif(stdev_transaction_amount, 0) AS z,
         h.hour_rows, f.is_fraud
  FROM t f JOIN baseline b USING (cc_num)
  JOIN hourly h ON f.cc_num = h.cc_num AND f.hour_key IS NOT DISTINCT FROM h.hour_key
),
grid AS (
  SELECT * FROM (VALUES ('Amount Spike', 2.0), ('Amount Spike', 2.5), ('Amount Spike', 3.0), ('Amount Spike', 3.5),
                        ('Amount Spike', 4.0), ('Velocity', 2.0), ('Velocity', 3.0), ('Velocity', 4.0),
                        ('Velocity', 5.0), ('Velocity', 6.0)) AS g(rule_name, threshold)
),
c AS (
  SELECT g.rule_name, CAST(g.threshold AS DOUBLE) AS threshold,
         CAST(sum(CASE WHEN (g.rule_name = 'Amount Spike' AND z > g.threshold) OR (g.rule_name = 'Velocity' AND hour_rows > g.threshold) THEN 1 ELSE 0 END) AS BIGINT) AS alerts,
         CAST(sum(CASE WHEN ((g.rule_name = 'Amount Spike' AND z > g.threshold) OR (g.rule_name = 'Velocity' AND hour_rows > g.threshold)) AND is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS hits,
         CAST(sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
  FROM z, grid g GROUP BY 1, 2
)
SELECT rule_name, threshold, alerts, hits,
       ((20000 * hits + alerts) // (2 * nullif(alerts, 0))) / 100.0 AS hit_rate_pct,
       ((20000 * hits + positives) // (2 * nullif(positives, 0))) / 100.0 AS recall_pct
FROM c
