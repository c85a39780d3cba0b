WITH v AS (
  SELECT product_id, created_at::DATE AS valid_from, unit_price, unit_cost FROM products
  QUALIFY row_number() OVER (PARTITION BY product_id, created_at::DATE
    ORDER BY created_at DESC, unit_price DESC NULLS LAST, unit_cost DESC NULLS LAST) = 1
), p AS (
  SELECT *, lead(valid_from) OVER w AS next_from, row_number() OVER w AS nth
  FROM v WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
)
SELECT p.product_id, p.valid_from, (p.next_from - 1)::DATE AS valid_to, p.unit_price AS list_price, p.unit_cost,
  coalesce(sum(s.quantity), 0)::BIGINT AS units,
  coalesce(sum(s.quantity * s.unit_price), 0)::DECIMAL(22,2) AS revenue,
  (coalesce(sum(s.quantity * s.unit_price), 0) - coalesce(sum(s.quantity), 0) * p.unit_cost)::DECIMAL(22,2) AS profit
FROM p LEFT JOIN sales_transactions s ON s.product_id = p.product_id
  AND (s.date >= p.valid_from OR p.nth = 1) AND (s.date < p.next_from OR p.next_from IS NULL)
GROUP BY p.product_id, p.valid_from, p.next_from, p.unit_price, p.unit_cost
