WITH ids AS (
  SELECT customer_id, CAST(date_trunc('month', MIN(signup_date)) AS DATE) AS cohort
  FROM customers WHERE signup_date IS NOT NULL GROUP BY 1
), sz AS (SELECT cohort, COUNT(*) AS n FROM ids GROUP BY 1),
rv AS (
  SELECT ids.cohort, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c FROM sales_transactions s JOIN ids ON s.customer_id = ids.customer_id GROUP BY 1
)
SELECT sz.cohort, sz.n AS cohort_size, CAST(CAST(COALESCE(rv.c, 0) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue,
  CASE WHEN (sz.n) = 0 THEN NULL ELSE CAST(CAST(sign(COALESCE(rv.c, 0)) * sign(sz.n) * ((2 * 1 * abs(COALESCE(rv.c, 0)) + abs(sz.n)) // (2 * abs(sz.n))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS revenue_per_customer
FROM sz LEFT JOIN rv ON sz.cohort = rv.cohort ORDER BY 1
