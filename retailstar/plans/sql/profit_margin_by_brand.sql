WITH pr AS (
  SELECT s.*, CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT) AS c,
    CASE WHEN p.unit_cost IS NULL THEN NULL ELSE CAST(s.quantity AS HUGEINT) * CAST(s.unit_price * 100 AS HUGEINT) - CAST(s.quantity AS HUGEINT) * CAST(p.unit_cost * 100 AS HUGEINT) END AS pc,
    p.product_id IS NOT NULL AS matched, p.category, p.brand
  FROM sales_transactions s LEFT JOIN products p ON s.product_id = p.product_id
), g AS (
  SELECT pr.brand AS brand, SUM(c) AS c, SUM(pc) AS pc, SUM(CASE WHEN pc IS NOT NULL THEN c END) AS kc
  FROM pr WHERE matched GROUP BY 1
)
SELECT brand, CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS revenue, CAST(CAST(pc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS profit, CASE WHEN (kc) = 0 THEN NULL ELSE CAST(CAST(sign(pc) * sign(kc) * ((2 * 10000 * abs(pc) + abs(kc)) // (2 * abs(kc))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS margin_pct
FROM g ORDER BY brand NULLS LAST
