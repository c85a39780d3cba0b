WITH r AS (
  SELECT p.product_id, coalesce(s.revenue, 0)::DECIMAL(22,2) AS revenue
  FROM (SELECT DISTINCT product_id FROM products) p
  LEFT JOIN (SELECT product_id, sum(quantity * unit_price) AS revenue FROM sales_transactions GROUP BY 1) s USING (product_id)
), c AS (
  SELECT *, row_number() OVER o AS revenue_rank, sum(revenue) OVER (o ROWS UNBOUNDED PRECEDING) AS running,
    sum(greatest(revenue, 0)) OVER () AS positive
  FROM r WINDOW o AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, running::DECIMAL(22,2) AS cumulative_revenue,
  CASE WHEN revenue <= 0 THEN 'C' WHEN (running - revenue) * 100 < positive * 80 THEN 'A'
    WHEN (running - revenue) * 100 < positive * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
