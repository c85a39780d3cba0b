SELECT 'customers.csv' AS file_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'stores.csv', COUNT(*) FROM stores
UNION ALL SELECT 'products.csv', COUNT(*) FROM products
UNION ALL SELECT 'sales_transactions.csv', COUNT(*) FROM sales_transactions
