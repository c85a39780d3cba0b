SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, promotion_id IS NOT NULL AS promoted,
  COUNT(*) AS n_lines, CAST(SUM(quantity) AS BIGINT) AS units,
  CAST(CAST(SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue,
  CAST(CAST(SUM(COALESCE(CAST(discount_amount * 100 AS HUGEINT), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS discount
FROM sales_transactions
GROUP BY 1, 2
ORDER BY 1, 2
