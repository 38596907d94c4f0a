WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY trans_num, ingested_at
           ORDER BY cc_num NULLS FIRST, trans_date_trans_time NULLS FIRST, amt NULLS FIRST, category NULLS FIRST,
                    merchant NULLS FIRST, state NULLS FIRST, is_fraud NULLS FIRST) AS rn
  FROM card_txn
  WHERE trans_num IS NOT NULL
),
deliveries AS (
  SELECT *, row(cc_num, trans_date_trans_time, amt, category, merchant, state, is_fraud) AS content FROM ranked WHERE rn = 1
),
compared AS (
  SELECT *, lag(content) OVER w AS before, row_number() OVER w AS place
  FROM deliveries
  WINDOW w AS (PARTITION BY trans_num ORDER BY ingested_at)
)
SELECT trans_num, cc_num, trans_date_trans_time, amt, category, merchant, state, is_fraud,
       CAST(row_number() OVER w AS INTEGER) AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM compared
WHERE place = 1 OR content IS DISTINCT FROM before
WINDOW w AS (PARTITION BY trans_num ORDER BY ingested_at)
