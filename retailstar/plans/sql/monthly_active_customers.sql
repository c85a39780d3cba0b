SELECT CAST(date_trunc('month', date) AS DATE) AS sale_month, COUNT(DISTINCT customer_id) AS active_customers,
  COUNT(*) AS n_rows FROM sales_transactions GROUP BY 1 ORDER BY 1
