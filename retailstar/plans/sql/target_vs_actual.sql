WITH t(region, monthly_target) AS (
  VALUES ('North', 50000), ('South', 45000), ('East', 60000), ('West', 55000)
), a AS (
  SELECT st.region, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c
  FROM sales_transactions s JOIN stores st ON s.store_id = st.store_id
  WHERE s.date >= DATE '2023-01-01' AND s.date < DATE '2023-02-01' GROUP BY 1
), j AS (
  SELECT t.region, CAST(t.monthly_target AS INTEGER) AS monthly_target, COALESCE(a.c, 0) AS c,
    CAST(t.monthly_target AS HUGEINT) * 100 AS tc
  FROM t LEFT JOIN a ON t.region = a.region
)
SELECT region, monthly_target, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS actual_sales, CAST(CAST(c - tc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(23,2)) AS variance,
  CASE WHEN (tc) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(tc) * ((2 * 10000 * abs(c) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS achievement_pct FROM j ORDER BY region
