SELECT 'dim_customer' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'dim_store', COUNT(*) FROM stores
UNION ALL SELECT 'dim_product', COUNT(*) FROM products
UNION ALL SELECT 'sales_fact', COUNT(*) FROM sales_transactions s LEFT JOIN products p ON s.product_id = p.product_id
