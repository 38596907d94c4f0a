WITH
-- include: _merchant_rows
,
ff AS (
  SELECT cc_num, min(trans_date_trans_time) AS first_fraud
  FROM card_txn WHERE is_fraud = 1 AND cc_num IS NOT NULL GROUP BY cc_num
),
per_card AS (
  SELECT m.mkey, m.cc_num,
         max(CASE WHEN m.is_fraud = 0 AND epoch_us(m.trans_date_trans_time) >= epoch_us(ff.first_fraud) - 2592000000000
                       AND m.trans_date_trans_time < ff.first_fraud THEN 1 ELSE 0 END) AS exposed
  FROM m LEFT JOIN ff ON m.cc_num = ff.cc_num
  WHERE m.mkey IS NOT NULL AND m.cc_num IS NOT NULL
  GROUP BY m.mkey, m.cc_num
)
SELECT mkey AS merchant, CAST(sum(exposed) AS BIGINT) AS exposed_cards, count(*) AS visiting_cards,
       CAST(sum(exposed) AS DOUBLE) / count(*) AS exposure_share
FROM per_card GROUP BY mkey HAVING sum(exposed) > 0
