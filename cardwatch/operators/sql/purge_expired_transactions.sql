WITH
-- include: _scores_ctes
,
-- include: _case_ctes
,
timed AS (
  SELECT cc_num, trans_num, coalesce(trans_date_trans_time, ingested_at) AS t FROM card_txn
),
marked AS (
  SELECT CAST(date_trunc('month', t) AS DATE) AS month, t < TIMESTAMP '2023-07-01' AS expired,
         coalesce(cc_num IN (SELECT cc_num FROM queue WHERE cc_num IS NOT NULL), false)
           OR coalesce(cc_num IN (SELECT cc_num FROM cases WHERE NOT decided AND cc_num IS NOT NULL), false)
           OR coalesce(trans_num IN (SELECT trans_num FROM cases WHERE NOT decided AND trans_num IS NOT NULL), false) AS evidence
  FROM timed
)
SELECT month, count(*) AS rows_before,
       count(*) FILTER (WHERE expired AND NOT evidence) AS rows_deleted,
       count(*) FILTER (WHERE expired AND evidence) AS rows_held,
       count(*) FILTER (WHERE NOT expired OR evidence) AS rows_left
FROM marked GROUP BY month
