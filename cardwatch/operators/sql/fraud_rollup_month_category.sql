WITH t AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', trans_date_trans_time) AS DATE)) AS DATE) AS month,
         category, is_fraud, amt
  FROM card_txn
),
g AS (
  SELECT month, category, GROUPING(month, category) AS gid, count(*) AS total_transactions,
         CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases, CAST(sum(amt) AS DECIMAL(28, 2)) AS total_amount
  FROM t GROUP BY ROLLUP (month, category)
)
SELECT CASE gid WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       month, category, total_transactions, fraud_cases, total_amount
FROM g
