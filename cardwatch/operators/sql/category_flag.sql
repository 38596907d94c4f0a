WITH
-- include: _flagged_ctes
SELECT trans_num, cc_num, category_flag FROM flagged
