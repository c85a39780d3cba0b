SELECT date AS sale_date, CAST(CAST(SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue,
  CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS n_lines
FROM sales_transactions GROUP BY 1 ORDER BY 1
