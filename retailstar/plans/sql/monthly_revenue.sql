SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, CAST(CAST(SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monthly_revenue
FROM sales_transactions GROUP BY 1 ORDER BY 1
