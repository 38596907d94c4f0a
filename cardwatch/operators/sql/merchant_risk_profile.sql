WITH
-- include: _merchant_rows
,
g AS (
  SELECT mkey AS merchant, count(*) AS total_transactions, count(DISTINCT cc_num) AS distinct_cards,
         CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases, CAST(sum(amt) AS DECIMAL(28, 2)) AS total_amount
  FROM m WHERE mkey IS NOT NULL GROUP BY mkey
)
SELECT merchant, total_transactions, distinct_cards, fraud_cases,
       ((20000 * fraud_cases + total_transactions) // (2 * nullif(total_transactions, 0))) / 100.0 AS fraud_rate_pct,
       total_amount
FROM g
