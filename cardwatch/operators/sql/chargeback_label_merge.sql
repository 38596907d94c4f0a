WITH
-- include: _case_ctes
,
labels AS (
  SELECT trans_num, CAST(max(is_fraud) AS INTEGER) AS is_fraud_before
  FROM card_txn WHERE trans_num IS NOT NULL GROUP BY trans_num
)
SELECT l.trans_num, l.is_fraud_before,
       CAST(CASE WHEN c.trans_num IS NOT NULL THEN 1 ELSE l.is_fraud_before END AS INTEGER) AS is_fraud,
       (CASE WHEN c.trans_num IS NOT NULL THEN 1 ELSE l.is_fraud_before END) IS DISTINCT FROM l.is_fraud_before AS changed
FROM labels l LEFT JOIN confirmed c ON l.trans_num = c.trans_num
