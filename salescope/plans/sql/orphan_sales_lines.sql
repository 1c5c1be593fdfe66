SELECT s.order_number, s.product_key, s.customer_key, s.order_date, s.shipping_date, s.due_date,
       s.sales_amount, s.quantity, s.price, timezone('UTC', s.loaded_at) AS loaded_at,
       p.product_key IS NULL AS unknown_product, c.customer_key IS NULL AS unknown_customer
FROM fact_sales s
LEFT JOIN (SELECT product_key FROM dim_products) p ON s.product_key = p.product_key
LEFT JOIN (SELECT customer_key FROM dim_customers) c ON s.customer_key = c.customer_key
WHERE p.product_key IS NULL OR c.customer_key IS NULL
