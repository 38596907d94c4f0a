WITH g AS (
  SELECT CAST(hour(timezone('UTC', trans_date_trans_time)) AS INTEGER) AS hour_of_day, count(*) AS total_transactions,
         CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases
  FROM card_txn GROUP BY 1
)
SELECT hour_of_day, total_transactions, fraud_cases,
       ((20000 * fraud_cases + total_transactions) // (2 * nullif(total_transactions, 0))) / 100.0 AS fraud_rate_pct
FROM g
