WITH
-- include: _scores_ctes
,
g AS (
  SELECT risk_label, count(*) AS customer_count, CAST(sum(confirmed_fraud) AS BIGINT) AS confirmed_fraud_customers
  FROM risk GROUP BY risk_label
)
SELECT risk_label, customer_count, confirmed_fraud_customers,
       ((20000 * confirmed_fraud_customers + customer_count) // (2 * nullif(customer_count, 0))) / 100.0 AS fraud_confirmation_rate
FROM g
