WITH m AS (
  SELECT p.category AS category, CAST(date_trunc('month', s.date) AS DATE) AS sale_month, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c
  FROM sales_transactions s JOIN products p ON s.product_id = p.product_id GROUP BY 1, 2
), g AS (SELECT category, sale_month, c, LAG(c) OVER (PARTITION BY category ORDER BY sale_month) AS p FROM m)
SELECT category, sale_month, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monthly_revenue, CAST(CAST(p AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS prev_month_revenue,
  CASE WHEN (p) = 0 THEN NULL ELSE CAST(CAST(sign(c - p) * sign(p) * ((2 * 100 * abs(c - p) + abs(p)) // (2 * abs(p))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS growth_pct
FROM g ORDER BY category NULLS LAST, sale_month
