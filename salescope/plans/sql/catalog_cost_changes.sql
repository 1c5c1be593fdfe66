WITH raw AS (
  SELECT file_name, line_number, line,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS l0
  FROM product_feed_lines
), cleaned AS (
  SELECT *, CASE WHEN starts_with(l0, chr(65279)) THEN substr(l0, 2) ELSE l0 END AS l FROM raw
), split AS (
  SELECT *, string_split(l, ',') AS f FROM cleaned
  WHERE l <> '' AND l <> 'product_key,product_id,product_number,product_name,category_id,category,subcategory,maintenance,cost,product_line,start_date'
), checked AS (
  SELECT *, len(f) = 11
        AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND (f[2] = '' OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL))
        AND (f[9] = '' OR (regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL))
        AND (f[11] = '' OR (regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND strftime(try_strptime(f[11], '%Y-%m-%d'), '%Y-%m-%d') = f[11])) AS ok
  FROM split
), valid AS (
  SELECT file_name, line_number,
         CAST(f[1] AS BIGINT) AS product_key, TRY_CAST(NULLIF(f[2], '') AS BIGINT) AS product_id,
         NULLIF(f[3], '') AS product_number, NULLIF(f[4], '') AS product_name, NULLIF(f[5], '') AS category_id,
         NULLIF(f[6], '') AS category, NULLIF(f[7], '') AS subcategory, NULLIF(f[8], '') AS maintenance,
         TRY_CAST(NULLIF(f[9], '') AS BIGINT) AS cost, NULLIF(f[10], '') AS product_line,
         CAST(try_strptime(NULLIF(f[11], ''), '%Y-%m-%d') AS DATE) AS start_date
  FROM checked WHERE ok
)
, ordered AS (
  SELECT file_name, line_number, product_key, cost,
         LAG(cost) OVER (PARTITION BY product_key ORDER BY file_name, line_number) AS old_cost,
         ROW_NUMBER() OVER (PARTITION BY product_key ORDER BY file_name, line_number) AS pos
  FROM valid
)
SELECT file_name, line_number, product_key, old_cost, cost AS new_cost FROM ordered
WHERE pos > 1 AND cost IS DISTINCT FROM old_cost ORDER BY file_name, line_number
