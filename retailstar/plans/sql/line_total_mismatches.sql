SELECT transaction_id, created_at, store_id, quantity, unit_price, total_amount,
  CAST(quantity * unit_price AS DECIMAL(14,2)) AS expected_total,
  CAST(total_amount - CAST(quantity * unit_price AS DECIMAL(14,2)) AS DECIMAL(15,2)) AS difference
FROM sales_transactions
WHERE total_amount IS NULL OR total_amount <> CAST(quantity * unit_price AS DECIMAL(14,2))
