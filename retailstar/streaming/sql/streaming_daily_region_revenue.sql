SELECT st.region, s.date AS sale_date,
  CAST(CAST(SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS daily_sales
FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id GROUP BY 1, 2
