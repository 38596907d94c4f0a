WITH
-- include: _scores_ctes
SELECT * FROM queue ORDER BY total_rules_triggered DESC, cc_num LIMIT 5
