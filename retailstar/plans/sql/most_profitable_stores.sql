WITH pr AS (
  SELECT s.*, CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT) AS c,
    CASE WHEN p.unit_cost IS NULL THEN NULL ELSE CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT) - CAST(s.quantity AS HUGEINT) * CAST(p.unit_cost * 100 AS HUGEINT) END AS pc,
    p.product_id IS NOT NULL AS matched, p.category
  FROM sales_transactions s LEFT JOIN products p ON s.product_id = p.product_id
), g AS (
  SELECT st.store_name, SUM(pc) AS pc FROM pr JOIN stores st ON pr.store_id = st.store_id GROUP BY 1
)
SELECT store_name, CAST(CAST(pc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_profit FROM g
ORDER BY pc DESC NULLS LAST, store_name NULLS LAST LIMIT 5
