SELECT t.trans_num, t.cc_num, t.state, h.state AS home_state,
       CASE WHEN upper(trim(t.state)) <> '' AND upper(trim(h.state)) <> ''
                 AND upper(trim(t.state)) <> upper(trim(h.state)) THEN 1 ELSE 0 END AS home_state_flag
FROM card_txn t LEFT JOIN card_holder h ON t.cc_num = h.cc_num
WHERE t.cc_num IS NOT NULL
