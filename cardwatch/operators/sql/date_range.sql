SELECT min(trans_date_trans_time) AS earliest_transaction, max(trans_date_trans_time) AS latest_transaction
FROM card_txn
