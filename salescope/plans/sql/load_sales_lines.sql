SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price,
       MIN(loaded_at) AS loaded_at
FROM fact_sales
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
