-- include: _flagged_ctes
,
scores AS (
  SELECT cc_num,
         CAST(max(CASE WHEN amount_spike_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END)
            + max(CASE WHEN category_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END)
            + max(CASE WHEN velocity_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END) AS INTEGER) AS total_rules_triggered,
         CAST(max(is_fraud) AS INTEGER) AS confirmed_fraud
  FROM flagged GROUP BY cc_num
),
risk AS (
  SELECT cc_num, total_rules_triggered,
         CASE WHEN total_rules_triggered >= 2 THEN 'High Risk'
              WHEN total_rules_triggered >= 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_label,
         confirmed_fraud
  FROM scores
),
queue AS (
  SELECT r.cc_num, r.risk_label, r.total_rules_triggered, r.confirmed_fraud,
         count(f.trans_num) AS total_transactions,
         CAST(sum(f.amt) AS DECIMAL(28, 2)) AS total_amount_spent,
         CAST(sum(f.amt) AS DOUBLE) / nullif(count(f.amt), 0) AS avg_transaction_amount
  FROM risk r JOIN flagged f ON r.cc_num = f.cc_num
  WHERE r.risk_label IN ('High Risk', 'Medium Risk')
  GROUP BY r.cc_num, r.risk_label, r.total_rules_triggered, r.confirmed_fraud
)
