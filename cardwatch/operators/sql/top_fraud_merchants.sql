WITH
-- include: _merchant_rows
,
g AS (
  SELECT mkey AS merchant, CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases, count(*) AS total_transactions
  FROM m WHERE mkey IS NOT NULL GROUP BY mkey
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY fraud_cases DESC, merchant) AS INTEGER) AS rank, *
  FROM g
)
SELECT rank, merchant, fraud_cases, total_transactions FROM r WHERE rank <= 20
