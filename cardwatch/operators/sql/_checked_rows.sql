checked AS (
  SELECT c.*, s.category AS code,
         CASE WHEN c.trans_num IS NULL THEN 'missing_trans_num'
              WHEN c.cc_num IS NULL THEN 'missing_card'
              WHEN c.trans_date_trans_time IS NULL THEN 'missing_time'
              WHEN c.amt IS NULL THEN 'missing_amount'
              WHEN c.is_fraud IS NULL OR c.is_fraud NOT IN (0, 1) THEN 'bad_label'
              WHEN s.category IS NULL THEN 'bad_category'
         END AS reason
  FROM card_txn c LEFT JOIN spend_category s ON lower(trim(c.category)) = s.category
)
