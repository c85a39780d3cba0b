WITH g AS (
  SELECT p.category, st.region, SUM(s.quantity) AS u, SUM(CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT)) AS c
  FROM sales_transactions s JOIN products p ON s.product_id = p.product_id
  JOIN stores st ON s.store_id = st.store_id GROUP BY 1, 2
), t AS (SELECT *, SUM(c) OVER (PARTITION BY region) AS rc FROM g)
SELECT category, region, CAST(u AS BIGINT) AS units, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue, CASE WHEN (rc) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(rc) * ((2 * 10000 * abs(c) + abs(rc)) // (2 * abs(rc))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS share_pct
FROM t ORDER BY region NULLS LAST, category NULLS LAST
