WITH v AS (
  SELECT trans_num, cc_num, trans_date_trans_time, amt, category, merchant, state, is_fraud,
         count(*) AS copies, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM card_txn WHERE trans_num IS NOT NULL
  GROUP BY trans_num, cc_num, trans_date_trans_time, amt, category, merchant, state, is_fraud
)
SELECT trans_num, CAST(sum(copies) AS BIGINT) AS copies, min(first_ingested_at) AS first_ingested_at,
       max(last_ingested_at) AS last_ingested_at, count(*) AS versions
FROM v GROUP BY trans_num HAVING sum(copies) > 1
