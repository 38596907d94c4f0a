SELECT c.case_id, c.trans_num, t.cc_num, min(t.ingested_at) AS received_at, min(c.updated_at) AS confirmed_at
FROM chargeback c JOIN card_txn t ON c.trans_num = t.trans_num
WHERE c.status = 'confirmed_fraud'
GROUP BY ALL
