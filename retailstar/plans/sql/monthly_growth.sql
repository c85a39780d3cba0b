WITH m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS c FROM sales_transactions GROUP BY 1
), g AS (SELECT sale_month, c, LAG(c) OVER (ORDER BY sale_month) AS p FROM m)
SELECT sale_month, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monthly_revenue, CAST(CAST(p AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS prev_month_revenue,
  CASE WHEN (p) = 0 THEN NULL ELSE CAST(CAST(sign(c - p) * sign(p) * ((2 * 100 * abs(c - p) + abs(p)) // (2 * abs(p))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS growth_pct
FROM g ORDER BY sale_month
