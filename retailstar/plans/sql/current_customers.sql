SELECT customer_id, first_name, last_name, email, city, signup_date, created_at
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY customer_id
    ORDER BY created_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
      email DESC NULLS LAST, city DESC NULLS LAST, signup_date DESC NULLS LAST
  ) AS rn
  FROM customers WHERE customer_id IS NOT NULL
) WHERE rn = 1
