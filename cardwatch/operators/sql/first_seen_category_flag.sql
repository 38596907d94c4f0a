WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY trans_date_trans_time ASC NULLS LAST,
                                           trans_num ASC NULLS LAST, amt, merchant, state, ingested_at) AS card_pos,
         row_number() OVER (PARTITION BY cc_num, category ORDER BY trans_date_trans_time ASC NULLS LAST,
                                           trans_num ASC NULLS LAST, amt, merchant, state, ingested_at) AS cat_pos,
         min(trans_date_trans_time) OVER (PARTITION BY cc_num) AS card_first_time
  FROM card_txn WHERE cc_num IS NOT NULL
),
k AS (
  SELECT *, first_value(trans_date_trans_time) OVER (PARTITION BY cc_num ORDER BY card_pos) AS t0,
            first_value(trans_num) OVER (PARTITION BY cc_num ORDER BY card_pos) AS id0
  FROM t
)
SELECT trans_num, cc_num,
       CASE WHEN cat_pos = 1 AND trans_date_trans_time IS NOT NULL
                 AND category IN ('shopping_net', 'grocery_net', 'misc_net') AND amt > 50
                 AND (trans_date_trans_time > t0 OR (trans_date_trans_time = t0 AND (id0 IS NOT NULL AND (trans_num IS NULL OR trans_num > id0))))
            THEN 1 ELSE 0 END AS new_category_flag
FROM k
