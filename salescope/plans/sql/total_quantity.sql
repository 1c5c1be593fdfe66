SELECT CAST(SUM(quantity) AS BIGINT) AS total_quantity FROM fact_sales
