SELECT CAST(SUM(sales_amount) AS BIGINT) AS total_sales, CAST(SUM(quantity) AS BIGINT) AS total_quantity,
       CAST(COUNT(DISTINCT order_number) AS BIGINT) AS total_order, CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS ordered_customers
FROM fact_sales
