WITH
-- include: _baseline_ctes
SELECT * FROM baseline
