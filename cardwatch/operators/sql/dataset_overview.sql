WITH a AS (
  SELECT count(DISTINCT cc_num) AS unique_customers, count(*) AS total_transactions,
         CAST(sum(is_fraud) AS BIGINT) AS total_fraud_cases
  FROM card_txn
)
SELECT unique_customers, total_transactions, total_fraud_cases,
       ((20000 * total_fraud_cases + total_transactions) // (2 * nullif(total_transactions, 0))) / 100.0 AS fraud_rate_pct
FROM a
