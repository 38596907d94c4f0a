WITH
-- include: _scores_ctes
SELECT q.cc_num, q.risk_label, q.total_rules_triggered, h.first_name, h.last_name, h.city,
       h.state AS home_state,
       CAST(CASE WHEN h.dob IS NULL OR h.dob = DATE '1900-01-01' THEN NULL
                 ELSE 2024 - year(h.dob) - CASE WHEN 6 < month(h.dob) OR (6 = month(h.dob) AND 30 < day(h.dob)) THEN 1 ELSE 0 END
            END AS INTEGER) AS age_years,
       CAST(date_diff('day', h.card_opened, DATE '2024-06-30') AS INTEGER) AS card_age_days
FROM queue q LEFT JOIN card_holder h ON q.cc_num = h.cc_num
