SELECT DISTINCT category FROM card_txn
