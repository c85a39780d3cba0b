SELECT s.transaction_id, s.product_id, s.quantity, s.unit_price, p.unit_cost,
  CAST(s.quantity * s.unit_price AS DECIMAL(12,2)) AS total_amount,
  CAST(CAST(s.quantity * s.unit_price AS DECIMAL(12,2)) - s.quantity * p.unit_cost AS DECIMAL(12,2)) AS profit
FROM sales_transactions s LEFT JOIN products p ON s.product_id = p.product_id
