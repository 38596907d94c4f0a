WITH
-- include: _flagged_ctes
SELECT trans_num, cc_num, state_flag FROM flagged
