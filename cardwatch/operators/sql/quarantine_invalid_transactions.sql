WITH
-- include: _checked_rows
SELECT trans_num, cc_num, trans_date_trans_time, amt, category, merchant, state, is_fraud, ingested_at, reason
FROM checked WHERE reason IS NOT NULL
