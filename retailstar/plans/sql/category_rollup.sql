WITH j AS (
  SELECT p.category, st.store_name, s.quantity, CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT) AS c
  FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
  JOIN stores st ON s.store_id = st.store_id
), r AS (
  SELECT category, store_name, SUM(quantity) AS q, SUM(c) AS c, GROUPING(category, store_name) AS lvl
  FROM j GROUP BY ROLLUP (category, store_name)
)
SELECT COALESCE(category, 'ALL CATEGORIES') AS category, COALESCE(store_name, 'ALL STORES') AS store_name,
  CAST(q AS BIGINT) AS total_quantity_sold, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_revenue
FROM r ORDER BY r.category NULLS LAST, r.store_name NULLS LAST, lvl
