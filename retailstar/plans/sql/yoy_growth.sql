WITH m AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS c FROM sales_transactions GROUP BY 1
)
SELECT a.sale_month, CAST(CAST(a.c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monthly_revenue, CAST(CAST(b.c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS prev_year_revenue,
  CASE WHEN (b.c) = 0 THEN NULL ELSE CAST(CAST(sign(a.c - b.c) * sign(b.c) * ((2 * 10000 * abs(a.c - b.c) + abs(b.c)) // (2 * abs(b.c))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS yoy_growth_pct
FROM m a LEFT JOIN m b ON b.sale_month = CAST(a.sale_month - INTERVAL 12 MONTH AS DATE)
ORDER BY a.sale_month
