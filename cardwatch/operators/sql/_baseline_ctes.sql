t AS (
  SELECT *,
         CAST(timezone('UTC', trans_date_trans_time) AS DATE) AS utc_day,
         CAST(hour(timezone('UTC', trans_date_trans_time)) AS INTEGER) AS utc_hr,
         CAST(floor(epoch(trans_date_trans_time) / 3600) AS BIGINT) AS hour_key
  FROM card_txn
),
b_agg AS (
  SELECT cc_num,
         CAST(sum(amt) AS DOUBLE) / nullif(count(amt), 0) AS avg_transaction_amount,
         stddev_samp(CAST(amt AS DOUBLE)) AS stdev_transaction_amount,
         max(amt) AS max_transaction_amount,
         count(trans_num) AS total_transactions,
         nullif(date_diff('day', min(utc_day), max(utc_day)), 0) AS span,
         sum(amt) AS amt_sum,
         count(DISTINCT merchant) AS count_distinct_merchants,
         count(DISTINCT category) AS count_distinct_categories,
         count(DISTINCT state) AS count_distinct_states
  FROM t GROUP BY cc_num
),
b_cat AS (
  SELECT cc_num, category AS v FROM (
    SELECT cc_num, category, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, category ASC NULLS FIRST) AS rn
    FROM (SELECT cc_num, category, count(*) AS n FROM t GROUP BY cc_num, category)) WHERE rn = 1
),
b_state AS (
  SELECT cc_num, state AS v FROM (
    SELECT cc_num, state, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, state ASC NULLS FIRST) AS rn
    FROM (SELECT cc_num, state, count(*) AS n FROM t GROUP BY cc_num, state)) WHERE rn = 1
),
b_hour AS (
  SELECT cc_num, utc_hr AS v FROM (
    SELECT cc_num, utc_hr, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, utc_hr ASC NULLS FIRST) AS rn
    FROM (SELECT cc_num, utc_hr, count(*) AS n FROM t GROUP BY cc_num, utc_hr)) WHERE rn = 1
),
baseline AS (
  SELECT a.cc_num,
         a.avg_transaction_amount,
         a.stdev_transaction_amount,
         a.max_transaction_amount,
         a.total_transactions,
         CAST(a.total_transactions AS DOUBLE) / a.span AS avg_daily_transaction_count,
         CAST(a.amt_sum AS DOUBLE) / a.span AS avg_daily_spend,
         a.count_distinct_merchants,
         a.count_distinct_categories,
         a.count_distinct_states,
         CASE WHEN a.cc_num IS NOT NULL THEN c.v END AS most_frequent_category,
         CASE WHEN a.cc_num IS NOT NULL THEN s.v END AS most_frequent_state,
         CASE WHEN a.cc_num IS NOT NULL THEN h.v END AS most_frequent_hour
  FROM b_agg a
  LEFT JOIN b_cat c ON a.cc_num IS NOT DISTINCT FROM c.cc_num
  LEFT JOIN b_state s ON a.cc_num IS NOT DISTINCT FROM s.cc_num
  LEFT JOIN b_hour h ON a.cc_num IS NOT DISTINCT FROM h.cc_num
)
