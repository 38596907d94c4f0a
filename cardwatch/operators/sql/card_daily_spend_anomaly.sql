WITH
-- include: _baseline_ctes
,
d AS (
  SELECT cc_num, utc_day AS day, count(*) AS day_rows, CAST(sum(amt) AS DECIMAL(28, 2)) AS day_total
  FROM t WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL GROUP BY cc_num, utc_day
)
SELECT d.cc_num, d.day, d.day_rows, d.day_total, b.avg_daily_spend,
       CAST(d.day_total AS DOUBLE) / b.avg_daily_spend AS ratio
FROM d JOIN baseline b ON d.cc_num = b.cc_num
WHERE b.avg_daily_spend > 0 AND CAST(d.day_total AS DOUBLE) > 3 * b.avg_daily_spend
