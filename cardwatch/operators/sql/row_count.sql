SELECT count(*) AS total_rows FROM card_txn
