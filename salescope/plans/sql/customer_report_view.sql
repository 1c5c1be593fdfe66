WITH b AS (
  SELECT c.customer_key, c.customer_number, c.first_name, c.last_name, c.birthdate,
         s.order_number, s.product_key, s.sales_amount, s.quantity, s.order_date
  FROM fact_sales s LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
  WHERE s.order_date IS NOT NULL
), a AS (
  SELECT customer_key, customer_number, first_name, last_name, birthdate,
         CAST(COUNT(DISTINCT order_number) AS BIGINT) AS total_orders, CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(COUNT(DISTINCT product_key) AS BIGINT) AS total_products,
         MIN(order_date) AS first_date, MAX(order_date) AS last_date
  FROM b GROUP BY 1, 2, 3, 4, 5
), d AS (
  SELECT *, CAST(2025 - year(birthdate) AS BIGINT) AS age,
         CAST(12 * (year(last_date) - year(first_date)) + month(last_date) - month(first_date) AS BIGINT) AS span
  FROM a
), report AS (
  SELECT customer_key, customer_number, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS fullname, age,
         CASE WHEN age < 20 THEN 'Under 20' WHEN age BETWEEN 20 AND 29 THEN '20-29' WHEN age BETWEEN 30 AND 39 THEN '30-39'
              WHEN age BETWEEN 40 AND 49 THEN '40-49' ELSE 'Above 50' END AS age_segmentation,
         total_orders, total_sales, total_quantity, total_products,
         CASE WHEN span >= 12 AND total_sales > 5000 THEN 'VIP' WHEN span >= 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS segmentation_cus,
         last_date, CAST(12 * (2025 - year(last_date)) + 1 - month(last_date) AS BIGINT) AS recency,
         CAST(CASE WHEN total_sales = 0 THEN 0 ELSE total_sales // NULLIF(total_orders, 0) END AS BIGINT) AS avg_sales,
         CAST(CASE WHEN span = 0 THEN total_sales ELSE total_sales // NULLIF(span, 0) END AS BIGINT) AS avg_monthly
  FROM d
)
SELECT * FROM report
