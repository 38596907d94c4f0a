WITH
-- include: _clean_ctes
,
-- include: _scores_ctes from clean
,
daily AS (SELECT CAST(timezone('UTC', trans_date_trans_time) AS DATE) AS d FROM flagged GROUP BY 1)
SELECT 'transactions' AS table_name, (SELECT count(*) FROM clean) AS row_count
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM checked WHERE reason IS NOT NULL)
UNION ALL SELECT 'customer_baseline', (SELECT count(*) FROM baseline)
UNION ALL SELECT 'flagged_transactions', (SELECT count(*) FROM flagged)
UNION ALL SELECT 'customer_risk_scores', (SELECT count(*) FROM risk)
UNION ALL SELECT 'daily_alert_summary', (SELECT count(*) FROM daily)
UNION ALL SELECT 'rule_performance', 5
UNION ALL SELECT 'high_risk_customers', (SELECT count(*) FROM queue)
