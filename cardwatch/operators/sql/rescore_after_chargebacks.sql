WITH
-- include: _scores_ctes
,
-- include: _case_ctes
,
relabelled AS (
  SELECT * REPLACE (CASE WHEN trans_num IN (SELECT trans_num FROM confirmed) THEN 1 ELSE is_fraud END AS is_fraud) FROM flagged
),
counted AS (
  SELECT cc_num,
         CAST(max(CASE WHEN amount_spike_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END)
            + max(CASE WHEN category_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END)
            + max(CASE WHEN velocity_flag = 1 AND is_fraud = 1 THEN 1 ELSE 0 END) AS INTEGER) AS total_rules_triggered,
         CAST(max(is_fraud) AS INTEGER) AS confirmed_fraud
  FROM relabelled GROUP BY cc_num
),
rescored AS (
  SELECT cc_num, total_rules_triggered,
         CASE WHEN total_rules_triggered >= 2 THEN 'High Risk' WHEN total_rules_triggered = 1 THEN 'Medium Risk' ELSE 'Low Risk' END AS risk_label,
         confirmed_fraud
  FROM counted
)
SELECT r.cc_num, r.total_rules_triggered AS previous_rules_triggered, r.risk_label AS previous_label, r.confirmed_fraud AS previous_confirmed,
       a.total_rules_triggered, a.risk_label, a.confirmed_fraud,
       (r.total_rules_triggered, r.risk_label, r.confirmed_fraud) IS DISTINCT FROM (a.total_rules_triggered, a.risk_label, a.confirmed_fraud) AS changed
FROM risk r JOIN rescored a USING (cc_num)
