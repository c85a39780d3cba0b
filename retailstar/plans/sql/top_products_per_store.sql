WITH g AS (
  SELECT st.store_name, p.product_name, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c,
    RANK() OVER (PARTITION BY st.store_name ORDER BY SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) DESC) AS rk
  FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id
  JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2
)
SELECT store_name, product_name, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS product_revenue FROM g WHERE rk <= 3
ORDER BY store_name NULLS LAST, rk, product_name NULLS LAST
