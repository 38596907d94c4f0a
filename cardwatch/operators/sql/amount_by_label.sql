WITH g AS (
  SELECT is_fraud, count(*) AS transaction_count,
         CAST(sum(amt) * 100 AS HUGEINT) AS cents, count(amt) AS n,
         min(amt) AS min_amount, max(amt) AS max_amount, CAST(sum(amt) AS DECIMAL(28, 2)) AS total_amount
  FROM card_txn GROUP BY is_fraud
)
SELECT is_fraud, transaction_count,
       CAST(sign(cents) * ((abs(cents) * 2 + n) // (2 * nullif(n, 0))) AS DOUBLE) / 100.0 AS avg_amount,
       min_amount, max_amount, total_amount
FROM g
