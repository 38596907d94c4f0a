WITH
months AS (
  SELECT DISTINCT CAST(date_trunc('month', CAST(timezone('UTC', trans_date_trans_time) AS DATE)) AS DATE) AS m
  FROM card_txn WHERE trans_date_trans_time IS NOT NULL
),
t AS (
  SELECT mo.m, c.*, CAST(floor(epoch(c.trans_date_trans_time) / 3600) AS BIGINT) AS hour_key
  FROM months mo JOIN card_txn c
    ON c.trans_date_trans_time < timezone('UTC', CAST(mo.m + INTERVAL 1 MONTH AS TIMESTAMP))
),
b_agg AS (
  SELECT m, cc_num,
         CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS avg_transaction_amount,
         stddev_samp(CAST(amt AS DOUBLE)) AS stdev_transaction_amount,
         max(amt) AS max_transaction_amount
  FROM t WHERE cc_num IS NOT NULL GROUP BY m, cc_num
),
b_cat AS (
  SELECT m, cc_num, category AS v FROM (
    SELECT m, cc_num, category,
           row_number() OVER (PARTITION BY m, cc_num ORDER BY n DESC, category ASC NULLS FIRST) AS rn
    FROM (SELECT m, cc_num, category, count(*) AS n FROM t WHERE cc_num IS NOT NULL GROUP BY m, cc_num, category))
  WHERE rn = 1
),
b_state AS (
  SELECT m, cc_num, state AS v FROM (
    SELECT m, cc_num, state,
           row_number() OVER (PARTITION BY m, cc_num ORDER BY n DESC, state ASC NULLS FIRST) AS rn
    FROM (SELECT m, cc_num, state, count(*) AS n FROM t WHERE cc_num IS NOT NULL GROUP BY m, cc_num, state))
  WHERE rn = 1
),
hourly AS (
  SELECT m, cc_num, hour_key, count(*) AS hour_rows FROM t WHERE cc_num IS NOT NULL GROUP BY m, cc_num, hour_key
),
flagged AS (
  SELECT t.m, t.cc_num, t.is_fraud,
         CASE WHEN (CAST(t.amt AS DOUBLE) - a.avg_transaction_amount) / nullif(a.stdev_transaction_amount, 0) > 3 THEN 1 ELSE 0 END AS amount_spike_flag,
         CASE WHEN t.category <> c.v AND t.category IN ('shopping_net', 'grocery_net', 'misc_net') AND t.amt > 50 THEN 1 ELSE 0 END AS category_flag,
         CASE WHEN h.hour_rows > 3 THEN 1 ELSE 0 END AS velocity_flag
  FROM t
  JOIN b_agg a ON t.m = a.m AND t.cc_num = a.cc_num
  JOIN b_cat c ON t.m = c.m AND t.cc_num = c.cc_num
  JOIN hourly h ON t.m = h.m AND t.cc_num = h.cc_num AND t.hour_key = h.hour_key
),
scores AS (
  SELECT m, cc_num,
         CAST(max(CASE WHEN amount_spike_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END)
            + max(CASE WHEN category_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END)
            + max(CASE WHEN velocity_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END) AS INTEGER) AS total_rules_triggered,
         CAST(max(is_fraud) AS INTEGER) AS confirmed_fraud
  FROM flagged GROUP BY m, cc_num
),
labelled AS (
  SELECT m, cc_num, total_rules_triggered,
         CASE WHEN total_rules_triggered >= 2 THEN 'High Risk'
              WHEN total_rules_triggered >= 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_label,
         confirmed_fraud
  FROM scores
)
SELECT l.m AS snapshot_month, l.cc_num, l.total_rules_triggered, l.risk_label, l.confirmed_fraud,
       p.risk_label AS previous_label
FROM labelled l
LEFT JOIN labelled p ON p.cc_num = l.cc_num AND p.m = CAST(l.m - INTERVAL 1 MONTH AS DATE)
