WITH cc AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort
  FROM customers WHERE signup_date IS NOT NULL
), cs AS (SELECT cohort, COUNT(DISTINCT customer_id) AS cohort_size FROM cc GROUP BY 1),
act AS (
  SELECT cc.cohort,
    CAST((year(s.date) - year(cc.cohort)) * 12 + (month(s.date) - month(cc.cohort)) AS INTEGER) AS period,
    COUNT(DISTINCT s.customer_id) AS active
  FROM sales_transactions s JOIN cc ON s.customer_id = cc.customer_id GROUP BY 1, 2
), w AS (
  SELECT cohort, MAX(CASE WHEN period = 0 THEN active END) AS m0,
    MAX(CASE WHEN period = 1 THEN active END) AS m1, MAX(CASE WHEN period = 2 THEN active END) AS m2
  FROM act GROUP BY 1
)
SELECT w.cohort, cs.cohort_size, w.m0 AS m0_customers, w.m1 AS m1_customers, w.m2 AS m2_customers,
  CASE WHEN (w.m0) = 0 THEN NULL ELSE CAST(CAST(sign(w.m1) * sign(w.m0) * ((2 * 10000 * abs(w.m1) + abs(w.m0)) // (2 * abs(w.m0))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS m1_retention_pct
FROM w JOIN cs ON w.cohort = cs.cohort ORDER BY 1
