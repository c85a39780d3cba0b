WITH daily AS (
  SELECT date AS sale_date, sum(quantity * unit_price) AS revenue FROM sales_transactions GROUP BY date
), months AS (
  SELECT date_trunc('month', sale_date) AS month, min(sale_date) AS first, max(sale_date) AS last
  FROM daily GROUP BY 1 HAVING count(*) >= 16
), days AS (
  SELECT month, CAST(d AS DATE) AS sale_date, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue
  FROM (SELECT month, unnest(generate_series(first, last, INTERVAL 1 DAY)) AS d FROM months)
  LEFT JOIN daily ON sale_date = CAST(d AS DATE)
), levels AS (
  SELECT *, median(CAST(revenue AS DOUBLE)) OVER (PARTITION BY month) AS typical FROM days
), expected AS (
  SELECT *, typical * median(revenue / nullif(typical, 0)) OVER (PARTITION BY dayofweek(sale_date)) AS expected_revenue FROM levels
), off AS (
  SELECT *, revenue / nullif(expected_revenue, 0) - 1 AS deviation FROM expected
), scored AS (
  SELECT *, deviation / nullif(1.4826 * median(abs(deviation)) OVER (), 0) AS score FROM off
)
SELECT sale_date, revenue, expected_revenue, score, coalesce(abs(score) > 3.5, false) AS is_unusual FROM scored
