SELECT ROW_NUMBER() OVER (ORDER BY date NULLS FIRST, created_at NULLS FIRST, transaction_id NULLS FIRST,
    customer_id NULLS FIRST, product_id NULLS FIRST, store_id NULLS FIRST, quantity NULLS FIRST,
    unit_price NULLS FIRST, total_amount NULLS FIRST, discount_amount NULLS FIRST, promotion_id NULLS FIRST) AS row_id,
  transaction_id, customer_id, product_id, store_id, date, quantity, unit_price, total_amount,
  discount_amount, promotion_id, created_at
FROM sales_transactions
