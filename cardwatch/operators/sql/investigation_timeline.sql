WITH
-- include: _scores_ctes
,
fired AS (
  SELECT *, list_filter([CASE WHEN amount_spike_flag = 1 THEN 'Amount Spike' END, CASE WHEN max_amount_flag = 1 THEN 'Max Amount' END,
                         CASE WHEN category_flag = 1 THEN 'Category' END, CASE WHEN state_flag = 1 THEN 'Geographic anomaly' END,
                         CASE WHEN velocity_flag = 1 THEN 'Velocity' END], lambda x: x IS NOT NULL) AS rules
  FROM flagged
)
SELECT cc_num, risk_label, 'alert' AS event, trans_date_trans_time AS event_at, trans_num, amt, category, merchant, state, rules,
       CAST(NULL AS BIGINT) AS case_id, CAST(NULL AS VARCHAR) AS status
FROM fired JOIN queue USING (cc_num)
WHERE len(rules) > 0
UNION
SELECT cc_num, risk_label, 'chargeback', updated_at, trans_num, disputed_amt, NULL, NULL, NULL, NULL, case_id, status
FROM chargeback JOIN queue USING (cc_num)
