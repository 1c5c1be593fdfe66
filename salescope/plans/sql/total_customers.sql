SELECT CAST(COUNT(customer_key) AS BIGINT) AS total_customers FROM dim_customers
