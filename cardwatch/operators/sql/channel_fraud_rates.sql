WITH t AS (
  SELECT c.*, coalesce(s.channel, 'unknown') AS channel
  FROM card_txn c LEFT JOIN spend_category s ON lower(trim(c.category)) = s.category
),
g AS (
  SELECT channel, count(*) AS total_transactions, CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases,
         CAST(sum(amt) AS DECIMAL(28, 2)) AS total_amount,
         CAST(sum(amt) FILTER (WHERE is_fraud = 1) AS DECIMAL(28, 2)) AS fraud_amount
  FROM t GROUP BY channel
)
SELECT channel, total_transactions, fraud_cases,
       ((20000 * fraud_cases + total_transactions) // (2 * nullif(total_transactions, 0))) / 100.0 AS fraud_rate_pct,
       total_amount, fraud_amount
FROM g
