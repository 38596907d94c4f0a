WITH g AS (
  SELECT category, count(*) AS total_transactions, CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases
  FROM card_txn GROUP BY category
), n AS (SELECT count(*) AS total FROM card_txn)
SELECT category, total_transactions, fraud_cases,
       ((20000 * fraud_cases + total) // (2 * nullif(total, 0))) / 100.0 AS fraud_rate_pct
FROM g, n
