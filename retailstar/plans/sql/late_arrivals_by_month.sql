SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE CAST(created_at AS DATE) > last_day(date)) AS n_late,
  CAST(CAST(COALESCE(SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) FILTER (WHERE CAST(created_at AS DATE) > last_day(date)), 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS late_revenue,
  MAX(created_at) AS last_arrival
FROM sales_transactions GROUP BY 1 ORDER BY 1
