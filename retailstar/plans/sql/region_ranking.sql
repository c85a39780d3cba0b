WITH r AS (
  SELECT st.region, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c
  FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id GROUP BY 1
)
SELECT region, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue, CAST(RANK() OVER (ORDER BY c DESC) AS INTEGER) AS revenue_rank
FROM r ORDER BY revenue_rank, region NULLS LAST
