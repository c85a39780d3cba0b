SELECT CAST(isodow(date) AS INTEGER) AS day_of_week, dayname(date) AS day_name,
  isodow(date) >= 6 AS is_weekend, CAST(CAST(SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue, COUNT(*) AS n_lines
FROM sales_transactions GROUP BY 1, 2, 3 ORDER BY 1
