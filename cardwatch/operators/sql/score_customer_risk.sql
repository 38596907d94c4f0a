WITH
-- include: _scores_ctes
SELECT cc_num, total_rules_triggered, risk_label, confirmed_fraud FROM risk
