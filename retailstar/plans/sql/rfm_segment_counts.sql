WITH m AS (
  SELECT customer_id, CAST(DATE '2025-01-01' - MAX(date) AS INTEGER) AS recency_days, COUNT(*) AS frequency,
    SUM(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) AS mc FROM sales_transactions GROUP BY customer_id
), sc AS (
  SELECT *, CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id ASC NULLS LAST) AS INTEGER) AS r_score,
    CAST(NTILE(5) OVER (ORDER BY frequency ASC, customer_id ASC NULLS LAST) AS INTEGER) AS f_score,
    CAST(NTILE(5) OVER (ORDER BY mc ASC, customer_id ASC NULLS LAST) AS INTEGER) AS m_score
  FROM m
), seg AS (
  SELECT sc.*, CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champion'
    WHEN r_score >= 3 AND f_score >= 3 AND m_score >= 3 THEN 'Loyal'
    WHEN r_score >= 4 AND f_score <= 2 AND m_score <= 2 THEN 'New'
    WHEN r_score <= 2 AND f_score >= 3 AND m_score >= 3 THEN 'At Risk'
    ELSE 'Others' END AS segment
  FROM sc
), al AS (
  SELECT seg.customer_id, c.first_name, c.last_name, seg.recency_days, seg.frequency,
    CAST(CAST(seg.mc AS DECIMAL(38,0)) * 0.01 AS DECIMAL(22,2)) AS monetary, seg.r_score, seg.f_score, seg.m_score, seg.segment
  FROM seg JOIN customers c ON seg.customer_id = c.customer_id
)
SELECT segment, COUNT(*) AS n_rows, COUNT(DISTINCT customer_id) AS n_customers,
  CAST(SUM(monetary) AS DECIMAL(32,2)) AS monetary FROM al GROUP BY 1 ORDER BY 1
