WITH
-- include: _case_ctes
SELECT * FROM cases
