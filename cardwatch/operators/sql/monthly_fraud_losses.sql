WITH
-- include: _clean_ctes
,
-- include: _flagged_ctes from clean
,
-- include: _case_ctes
,
judged AS (
  SELECT *, trans_num IN (SELECT trans_num FROM confirmed) AS bank,
         greatest(amount_spike_flag, max_amount_flag, category_flag, state_flag, velocity_flag) = 1 AS alerted
  FROM flagged
)
SELECT CAST(date_trunc('month', timezone('UTC', trans_date_trans_time)) AS DATE) AS month,
       coalesce(sum(amt), 0) AS total_amount, count(*) FILTER (is_fraud = 1 OR bank) AS fraud_cases,
       coalesce(sum(amt) FILTER (is_fraud = 1 OR bank), 0) AS fraud_amount,
       coalesce(sum(amt) FILTER ((is_fraud = 1 OR bank) AND alerted), 0) AS alerted_amount,
       coalesce(sum(amt) FILTER ((is_fraud = 1 OR bank) AND NOT alerted), 0) AS missed_amount,
       coalesce(sum(amt) FILTER (bank), 0) AS confirmed_amount
FROM judged GROUP BY 1
