WITH d AS (
  SELECT s.date AS sale_date, st.region, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c
  FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id GROUP BY 1, 2
)
SELECT sale_date, region, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS daily_sales,
  CAST(CAST(SUM(c) OVER (PARTITION BY region ORDER BY sale_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(32,2)) AS running_total_sales
FROM d ORDER BY region NULLS LAST, sale_date
