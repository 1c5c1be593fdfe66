SELECT CAST(COUNT(DISTINCT order_number) AS BIGINT) AS total_order FROM fact_sales
