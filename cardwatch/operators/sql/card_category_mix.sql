WITH t AS (
  SELECT c.cc_num, s.category AS code
  FROM card_txn c LEFT JOIN spend_category s ON lower(trim(c.category)) = s.category
  WHERE c.cc_num IS NOT NULL
)
SELECT cc_num,
       count(*) FILTER (WHERE code = 'shopping_net') AS shopping_net,
       count(*) FILTER (WHERE code = 'grocery_net') AS grocery_net,
       count(*) FILTER (WHERE code = 'misc_net') AS misc_net,
       count(*) FILTER (WHERE code = 'shopping_pos') AS shopping_pos,
       count(*) FILTER (WHERE code = 'grocery_pos') AS grocery_pos,
       count(*) FILTER (WHERE code = 'misc_pos') AS misc_pos,
       count(*) FILTER (WHERE code = 'entertainment') AS entertainment,
       count(*) FILTER (WHERE code = 'personal_care') AS personal_care,
       count(*) FILTER (WHERE code = 'food_dining') AS food_dining,
       count(*) FILTER (WHERE code = 'gas_transport') AS gas_transport,
       count(*) FILTER (WHERE code = 'health_fitness') AS health_fitness,
       count(*) FILTER (WHERE code = 'kids_pets') AS kids_pets,
       count(*) FILTER (WHERE code = 'travel') AS travel,
       count(*) FILTER (WHERE code = 'home') AS home,
       count(*) FILTER (WHERE code IS NULL) AS other_rows,
       count(*) AS total_rows
FROM t GROUP BY cc_num
