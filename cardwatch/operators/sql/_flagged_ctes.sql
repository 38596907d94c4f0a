-- include: _baseline_ctes
,
hourly AS (
  SELECT cc_num, hour_key, count(*) AS hour_rows FROM t WHERE cc_num IS NOT NULL GROUP BY cc_num, hour_key
),
flagged AS (
  SELECT t.trans_num, t.cc_num, t.trans_date_trans_time, t.amt, t.category, t.state, t.merchant, t.is_fraud,
         b.avg_transaction_amount, b.stdev_transaction_amount, b.max_transaction_amount,
         b.most_frequent_category, b.most_frequent_state,
         CASE WHEN (CAST(t.amt AS DOUBLE) - b.avg_transaction_amount) / nullif(b.stdev_transaction_amount, 0) > 3 THEN 1 ELSE 0 END AS amount_spike_flag,
         CASE WHEN t.amt > b.max_transaction_amount THEN 1 ELSE 0 END AS max_amount_flag,
         CASE WHEN t.category <> b.most_frequent_category AND t.category IN ('shopping_net', 'grocery_net', 'misc_net') AND t.amt > 50 THEN 1 ELSE 0 END AS category_flag,
         CASE WHEN t.state <> b.most_frequent_state THEN 1 ELSE 0 END AS state_flag,
         CASE WHEN h.hour_rows > 3 THEN 1 ELSE 0 END AS velocity_flag
  FROM t
  JOIN baseline b ON t.cc_num = b.cc_num
  JOIN hourly h ON t.cc_num = h.cc_num AND t.hour_key IS NOT DISTINCT FROM h.hour_key
)
