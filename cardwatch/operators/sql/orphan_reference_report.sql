SELECT 'cards_without_holder' AS check_name,
       (SELECT count(DISTINCT cc_num) FROM card_txn WHERE cc_num IS NOT NULL
          AND cc_num NOT IN (SELECT cc_num FROM card_holder WHERE cc_num IS NOT NULL)) AS row_count
UNION ALL
SELECT 'holders_without_transactions',
       (SELECT count(*) FROM card_holder h WHERE NOT EXISTS (SELECT 1 FROM card_txn t WHERE t.cc_num = h.cc_num))
UNION ALL
SELECT 'chargebacks_without_transaction',
       (SELECT count(*) FROM chargeback c WHERE c.trans_num IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM card_txn t WHERE t.trans_num = c.trans_num))
UNION ALL
SELECT 'chargebacks_without_trans_num', (SELECT count(*) FROM chargeback WHERE trans_num IS NULL)
UNION ALL
SELECT 'chargeback_card_mismatch',
       (SELECT count(*) FROM chargeback c WHERE c.cc_num IS NOT NULL
          AND EXISTS (SELECT 1 FROM card_txn t WHERE t.trans_num = c.trans_num)
          AND NOT EXISTS (SELECT 1 FROM card_txn t WHERE t.trans_num = c.trans_num AND t.cc_num = c.cc_num))
