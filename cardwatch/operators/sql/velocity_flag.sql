WITH
-- include: _flagged_ctes
SELECT trans_num, cc_num, velocity_flag FROM flagged
