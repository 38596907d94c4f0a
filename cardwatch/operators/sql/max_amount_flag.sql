WITH
-- include: _flagged_ctes
SELECT trans_num, cc_num, max_amount_flag FROM flagged
