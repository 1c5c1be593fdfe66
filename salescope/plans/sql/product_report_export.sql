WITH b AS (
  SELECT p.product_key, p.product_name, p.category, p.subcategory, p.cost,
         s.order_number, s.customer_key, s.sales_amount, s.quantity, s.order_date
  FROM fact_sales s LEFT JOIN dim_products p ON s.product_key = p.product_key
  WHERE s.order_date IS NOT NULL
), a AS (
  SELECT product_key, product_name, category, subcategory, cost,
         CAST(COUNT(DISTINCT order_number) AS BIGINT) AS total_orders, CAST(SUM(sales_amount) AS BIGINT) AS total_sales,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity, CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS total_customers,
         MIN(order_date) AS first_date, MAX(order_date) AS last_date
  FROM b GROUP BY 1, 2, 3, 4, 5
), d AS (
  SELECT *, CAST(12 * (year(last_date) - year(first_date)) + month(last_date) - month(first_date) AS BIGINT) AS lifespan FROM a
), report AS (
  SELECT product_key, product_name, category, subcategory, cost, last_date AS last_sale_date,
         CAST(12 * (2025 - year(last_date)) + 1 - month(last_date) AS BIGINT) AS recency_in_months,
         CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
         lifespan, total_orders, total_sales, total_quantity, total_customers,
         CASE WHEN total_quantity IS NULL OR total_quantity = 0 OR total_sales IS NULL THEN NULL ELSE
           CAST((CASE WHEN (total_sales < 0) <> (total_quantity < 0) THEN -1 ELSE 1 END)
                * ((2 * abs(CAST(total_sales AS HUGEINT)) * 10 + abs(total_quantity)) // (2 * abs(total_quantity))) AS DOUBLE) / 10.0 END AS avg_selling_price,
         CAST(total_sales // NULLIF(total_orders, 0) AS BIGINT) AS avg_order_revenue,
         CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // NULLIF(lifespan, 0) END AS BIGINT) AS avg_monthly_revenue
  FROM d
)
SELECT * FROM report
