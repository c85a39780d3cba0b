SELECT CAST(date_trunc('month', s.date) AS DATE) AS sale_month, st.region, CAST(CAST(SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monthly_revenue
FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
