WITH
-- include: _baseline_ctes
,
hourly AS (
  SELECT cc_num, hour_key, count(*) AS hour_rows FROM t WHERE cc_num IS NOT NULL GROUP BY cc_num, hour_key
),
rows_ AS (
  SELECT t.*, b.avg_transaction_amount, b.stdev_transaction_amount, b.max_transaction_amount,
         b.most_frequent_category, b.most_frequent_state, h.hour_rows
  FROM t JOIN baseline b ON t.cc_num = b.cc_num
  JOIN hourly h ON t.cc_num = h.cc_num AND t.hour_key = h.hour_key
  UNION ALL
  SELECT t.*, b.avg_transaction_amount, b.stdev_transaction_amount, b.max_transaction_amount,
         b.most_frequent_category, b.most_frequent_state, h.hour_rows
  FROM t JOIN baseline b ON t.cc_num = b.cc_num
  JOIN hourly h ON t.cc_num = h.cc_num AND h.hour_key IS NULL AND t.hour_key IS NULL
)
SELECT r.trans_num, r.cc_num, CAST(s.rule_id AS INTEGER) AS rule_id, s.rule_name,
       CASE WHEN (s.rule_id = 1 AND (CAST(r.amt AS DOUBLE) - r.avg_transaction_amount) / nullif(r.stdev_transaction_amount, 0) > s.threshold)
              OR (s.rule_id = 2 AND r.amt > r.max_transaction_amount)
              OR (s.rule_id = 3 AND r.category <> r.most_frequent_category AND list_contains(s.categories, r.category) AND r.amt > s.threshold)
              OR (s.rule_id = 4 AND r.state <> r.most_frequent_state)
              OR (s.rule_id = 5 AND r.hour_rows > s.threshold)
            THEN 1 ELSE 0 END AS hit
FROM rows_ r JOIN rule_setting s ON s.enabled
