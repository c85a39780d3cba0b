WITH cc AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort
  FROM customers WHERE signup_date IS NOT NULL
), cs AS (SELECT cohort, COUNT(DISTINCT customer_id) AS cohort_size FROM cc GROUP BY 1),
act AS (
  SELECT cc.cohort,
    CAST((year(s.date) - year(cc.cohort)) * 12 + (month(s.date) - month(cc.cohort)) AS INTEGER) AS period,
    COUNT(DISTINCT s.customer_id) AS active
  FROM sales_transactions s JOIN cc ON s.customer_id = cc.customer_id GROUP BY 1, 2
)
SELECT act.cohort, act.period, cs.cohort_size, act.active AS active_customers,
  CASE WHEN (cs.cohort_size) = 0 THEN NULL ELSE CAST(CAST(sign(act.active) * sign(cs.cohort_size) * ((2 * 10000 * abs(act.active) + abs(cs.cohort_size)) // (2 * abs(cs.cohort_size))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS retention_pct
FROM act JOIN cs ON act.cohort = cs.cohort ORDER BY 1, 2
