WITH lives AS (
  SELECT customer_id, min(date) AS first, max(date) AS last, max(date) < DATE '2024-10-03' AS stopped
  FROM sales_transactions
  WHERE customer_id IS NOT NULL AND date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  GROUP BY customer_id
), ended AS (
  SELECT CAST((CASE WHEN stopped THEN last ELSE DATE '2024-12-31' END - first) // 30 AS INT) AS lifetime_month, stopped
  FROM lives
), counted AS (
  SELECT m.lifetime_month, count(*) FILTER (e.stopped) AS n_stopped, count(*) FILTER (NOT e.stopped) AS n_active
  FROM (SELECT CAST(unnest(range(max(lifetime_month) + 1)) AS INT) AS lifetime_month FROM ended) m
  LEFT JOIN ended e USING (lifetime_month)
  GROUP BY m.lifetime_month
), risked AS (
  SELECT *, CAST(sum(n_stopped + n_active) OVER (ORDER BY lifetime_month DESC) AS BIGINT) AS n_at_risk FROM counted
)
SELECT lifetime_month, n_at_risk, n_stopped, n_active,
  product(1 - n_stopped / n_at_risk) OVER (ORDER BY lifetime_month) AS survival_share
FROM risked
