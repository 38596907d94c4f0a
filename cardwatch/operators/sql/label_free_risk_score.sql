WITH
-- include: _flagged_ctes
,
s AS (
  SELECT cc_num,
         CAST(max(amount_spike_flag) + max(category_flag) + max(velocity_flag) AS INTEGER) AS total_rules_triggered,
         CAST(sum(CASE WHEN amount_spike_flag = 1 OR category_flag = 1 OR velocity_flag = 1 THEN 1 ELSE 0 END) AS BIGINT) AS total_alerts,
         CAST(max(is_fraud) AS INTEGER) AS confirmed_fraud
  FROM flagged GROUP BY cc_num
)
SELECT cc_num, total_rules_triggered,
       CASE WHEN total_rules_triggered >= 2 THEN 'High Risk' WHEN total_rules_triggered >= 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_label,
       total_alerts, confirmed_fraud
FROM s
