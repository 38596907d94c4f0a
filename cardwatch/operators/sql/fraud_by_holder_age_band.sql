WITH t AS (
  SELECT c.is_fraud,
         CAST(timezone('UTC', c.trans_date_trans_time) AS DATE) AS d,
         CASE WHEN h.dob = DATE '1900-01-01' THEN NULL ELSE h.dob END AS dob
  FROM card_txn c LEFT JOIN card_holder h ON c.cc_num = h.cc_num
),
a AS (
  SELECT is_fraud,
         year(d) - year(dob) - CASE WHEN month(d) < month(dob) OR (month(d) = month(dob) AND day(d) < day(dob)) THEN 1 ELSE 0 END AS age
  FROM t
),
b AS (
  SELECT is_fraud, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 25 THEN 'under_25' WHEN age < 35 THEN '25_34'
                        WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64'
                        ELSE '65_plus' END AS age_band
  FROM a
),
g AS (
  SELECT age_band, count(*) AS total_transactions, CAST(coalesce(sum(is_fraud), 0) AS BIGINT) AS fraud_cases
  FROM b GROUP BY age_band
)
SELECT age_band, total_transactions, fraud_cases,
       ((20000 * fraud_cases + total_transactions) // (2 * nullif(total_transactions, 0))) / 100.0 AS fraud_rate_pct
FROM g
