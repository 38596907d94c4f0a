WITH c AS (
  SELECT cc_num, category, count(*) AS n FROM card_txn WHERE cc_num IS NOT NULL GROUP BY cc_num, category
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cc_num ORDER BY n DESC, category ASC NULLS FIRST) AS rk FROM c
),
u AS (SELECT cc_num, category FROM r WHERE rk <= 3 AND category IS NOT NULL)
SELECT t.trans_num, t.cc_num,
       CASE WHEN t.category IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM u WHERE u.cc_num = t.cc_num AND u.category = t.category)
                 AND t.category IN ('shopping_net', 'grocery_net', 'misc_net') AND t.amt > 50
            THEN 1 ELSE 0 END AS top3_category_flag
FROM card_txn t WHERE t.cc_num IS NOT NULL
