SELECT date_time, total_sales,
       CAST(SUM(total_sales) OVER (ORDER BY date_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_total
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS date_time, CAST(SUM(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY date_time
