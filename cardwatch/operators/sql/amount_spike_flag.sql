WITH
-- include: _flagged_ctes
SELECT trans_num, cc_num, amount_spike_flag FROM flagged
