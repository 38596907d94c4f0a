WITH t AS (
  SELECT cc_num, CAST(timezone('UTC', trans_date_trans_time) AS DATE) AS day, amt, state
  FROM card_txn WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
),
days AS (SELECT DISTINCT cc_num, day FROM t)
SELECT d.cc_num, d.day, count(*) AS rows_30d, CAST(sum(t.amt) AS DECIMAL(28, 2)) AS amount_30d,
       CAST(sum(t.amt) AS DOUBLE) / nullif(count(t.amt), 0) AS avg_30d,
       count(DISTINCT t.state) AS distinct_states_30d
FROM days d JOIN t ON t.cc_num = d.cc_num AND t.day BETWEEN d.day - 29 AND d.day
GROUP BY d.cc_num, d.day
