WITH k AS (
  SELECT SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS c, COUNT(*) AS n, SUM(quantity) AS u,
    COUNT(DISTINCT customer_id) AS b, COUNT(DISTINCT product_id) AS p FROM sales_transactions
)
SELECT CAST(CAST(c AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS total_revenue, n AS n_lines, CAST(u AS BIGINT) AS n_units, b AS n_buyers,
  p AS n_products, CASE WHEN (n) = 0 THEN NULL ELSE CAST(CAST(sign(c) * sign(n) * ((2 * 1 * abs(c) + abs(n)) // (2 * abs(n))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS avg_line_value FROM k
