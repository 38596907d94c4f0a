WITH
-- include: _flagged_ctes
,
-- include: _case_ctes
,
j AS (SELECT f.* FROM flagged f JOIN confirmed c ON f.trans_num = c.trans_num),
totals AS (
  SELECT count(*) AS charged,
         coalesce(sum(amount_spike_flag), 0) a1, coalesce(sum(max_amount_flag), 0) a2,
         coalesce(sum(category_flag), 0) a3, coalesce(sum(state_flag), 0) a4,
         coalesce(sum(velocity_flag), 0) a5,
         coalesce(sum(CASE WHEN greatest(amount_spike_flag, max_amount_flag, category_flag, state_flag, velocity_flag) = 1 THEN 1 ELSE 0 END), 0) a6
  FROM j
),
long AS (
  SELECT 'Amount Spike' AS rule_name, charged, a1 AS caught FROM totals
  UNION ALL SELECT 'Max Amount', charged, a2 FROM totals
  UNION ALL SELECT 'Category', charged, a3 FROM totals
  UNION ALL SELECT 'Geographic anomaly', charged, a4 FROM totals
  UNION ALL SELECT 'Velocity', charged, a5 FROM totals
  UNION ALL SELECT 'Any rule', charged, a6 FROM totals
)
SELECT rule_name, charged AS charged_back_rows, CAST(caught AS BIGINT) AS caught_rows,
       ((20000 * caught + charged) // (2 * nullif(charged, 0))) / 100.0 AS recall_pct
FROM long
