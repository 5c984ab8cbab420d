-- Customers who order again, by month of first order and months since then.
WITH monthly AS (
  SELECT customer_id, CAST(date_trunc('month', datetime) AS DATE) AS month, sum(price) AS revenue
  FROM clean_orders WHERE year(datetime) BETWEEN 2021 AND 2024 GROUP BY 1, 2
), firsts AS (
  SELECT customer_id, min(month) AS cohort FROM monthly GROUP BY 1
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1
), grid AS (
  SELECT cohort, cohort_size, CAST(unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM monthly)) + 1)) AS INTEGER) AS months_later
  FROM sizes
), back AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_later, count(*) AS customers, sum(revenue) AS revenue
  FROM monthly JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort, months_later, cohort_size, coalesce(customers, 0) AS customers,
       coalesce(customers, 0) / cohort_size AS retention, CAST(coalesce(revenue, 0) AS DECIMAL(28, 2)) AS revenue
FROM grid LEFT JOIN back USING (cohort, months_later)
