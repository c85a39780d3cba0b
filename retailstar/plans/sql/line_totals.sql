SELECT transaction_id, created_at, quantity, unit_price,
  CAST(quantity * unit_price AS DECIMAL(12,2)) AS total_amount FROM sales_transactions
