rule_names AS (
  SELECT * FROM (VALUES (1, 'Amount Spike'), (2, 'Max Amount'), (3, 'Category'),
                        (4, 'Geographic anomaly'), (5, 'Velocity')) AS v(rule_id, rule_name)
)
