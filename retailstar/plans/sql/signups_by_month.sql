WITH ids AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(signup_date)) AS DATE) AS cohort
  FROM customers WHERE signup_date IS NOT NULL GROUP BY 1
)
SELECT cohort AS signup_month, COUNT(*) AS new_customers FROM ids GROUP BY 1 ORDER BY 1
