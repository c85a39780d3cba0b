SELECT s.transaction_id, s.date AS sale_date, s.customer_id, s.product_id, s.store_id, s.quantity,
  s.unit_price, CAST(s.quantity * s.unit_price AS DECIMAL(12,2)) AS revenue, c.first_name, c.last_name,
  c.signup_date, st.store_name, st.region, p.product_name, p.category, p.brand, p.unit_cost
FROM sales_transactions s
LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN stores st ON s.store_id = st.store_id
LEFT JOIN products p ON s.product_id = p.product_id
