SELECT product_id, product_name, category, brand, unit_cost, unit_price, created_at
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY product_id
    ORDER BY created_at DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
      brand DESC NULLS LAST, unit_cost DESC NULLS LAST, unit_price DESC NULLS LAST
  ) AS rn
  FROM products WHERE product_id IS NOT NULL
) WHERE rn = 1
