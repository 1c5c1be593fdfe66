WITH g AS (
  SELECT d.category, CAST(SUM(s.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales s LEFT JOIN dim_products d ON s.product_key = d.product_key GROUP BY d.category
), t AS (
  SELECT *, CAST(SUM(total_sales) OVER () AS BIGINT) AS over_sales FROM g
), h AS (
  SELECT *, CASE WHEN total_sales IS NULL OR over_sales IS NULL OR over_sales = 0 THEN NULL
                 ELSE (CASE WHEN (total_sales < 0) <> (over_sales < 0) THEN -1 ELSE 1 END)
                      * ((2 * abs(CAST(total_sales AS HUGEINT)) * 10000 + abs(over_sales)) // (2 * abs(over_sales))) END AS hundredths
  FROM t
)
SELECT category, total_sales, over_sales,
       CASE WHEN hundredths IS NULL THEN NULL ELSE
         (CASE WHEN hundredths < 0 THEN '-' ELSE '' END) || CAST(abs(hundredths) // 100 AS VARCHAR)
         || (CASE WHEN abs(hundredths) % 100 = 0 THEN ''
                  WHEN abs(hundredths) % 10 = 0 THEN '.' || CAST((abs(hundredths) % 100) // 10 AS VARCHAR)
                  ELSE '.' || lpad(CAST(abs(hundredths) % 100 AS VARCHAR), 2, '0') END) || '%' END AS percentage_sales
FROM h ORDER BY total_sales DESC
