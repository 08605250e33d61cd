"""Reference SQL (DuckDB dialect) stating what the order upsert jobs return."""

SOURCE_CTE = """
src AS (
  SELECT file_path, landed_at, line_no,
    CAST(nullif(trim(split_part(line, ',', 1)), '') AS BIGINT) AS order_id,
    CAST(nullif(trim(split_part(line, ',', 2)), '') AS INTEGER) AS customer_id,
    CAST(nullif(trim(split_part(line, ',', 3)), '') AS DATE) AS order_date,
    CAST(nullif(trim(split_part(line, ',', 4)), '') AS DECIMAL(10,2)) AS total_amount
  FROM order_files WHERE line_no > 1
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY landed_at DESC, file_path DESC, line_no DESC) AS rn
    FROM src WHERE order_id IS NOT NULL) WHERE rn = 1
),
merged AS (
  SELECT order_id, customer_id, order_date, total_amount FROM order_book
  WHERE order_id NOT IN (SELECT order_id FROM latest)
  UNION ALL
  SELECT order_id, customer_id, order_date, total_amount FROM latest
)"""

READ_ORDERS_CSV = f"""
WITH {SOURCE_CTE}
SELECT order_id, customer_id, order_date, total_amount FROM src
"""

STAGED_UPSERT = f"""
WITH {SOURCE_CTE}
SELECT * FROM merged
"""

COMPARE_LOADED_TABLES = f"""
WITH {SOURCE_CTE},
j AS (
  SELECT coalesce(b.order_id, a.order_id) AS order_id, b.order_id IS NOT NULL AS in_b,
         a.order_id IS NOT NULL AS in_a,
         concat_ws(',',
           CASE WHEN b.customer_id IS DISTINCT FROM a.customer_id THEN 'customer_id' END,
           CASE WHEN b.order_date IS DISTINCT FROM a.order_date THEN 'order_date' END,
           CASE WHEN b.total_amount IS DISTINCT FROM a.total_amount THEN 'total_amount' END) AS diff
  FROM order_book b FULL JOIN merged a ON a.order_id = b.order_id
)
SELECT order_id,
  CASE WHEN NOT in_b THEN 'added' WHEN NOT in_a THEN 'removed' ELSE 'changed' END AS change,
  CASE WHEN in_a AND in_b THEN diff END AS changed_columns
FROM j WHERE NOT in_a OR NOT in_b OR diff <> ''
"""

ORDER_UPSERT_AUDIT = f"""
WITH {SOURCE_CTE},
files AS (
  SELECT file_path, min(landed_at) AS landed_at, count(*) FILTER (WHERE line_no > 1) AS rows_read
  FROM order_files GROUP BY file_path
),
keys AS (SELECT DISTINCT file_path, landed_at, order_id FROM src WHERE order_id IS NOT NULL),
firsts AS (
  SELECT order_id, arg_min(file_path, (landed_at, file_path)) AS first_file
  FROM keys GROUP BY order_id
),
marked AS (
  SELECT k.file_path,
         (k.order_id NOT IN (SELECT order_id FROM order_book) AND f.first_file = k.file_path) AS is_new
  FROM keys k JOIN firsts f USING (order_id)
),
per_file AS (
  SELECT file_path, count(*) FILTER (WHERE is_new) AS inserted,
         count(*) FILTER (WHERE NOT is_new) AS updated
  FROM marked GROUP BY file_path
),
nulls AS (SELECT file_path, count(*) AS null_keys FROM src WHERE order_id IS NULL GROUP BY file_path)
SELECT f.file_path, f.landed_at, f.rows_read, coalesce(n.null_keys, 0) AS null_keys,
       coalesce(p.inserted, 0) AS inserted, coalesce(p.updated, 0) AS updated,
       (SELECT count(*) FROM order_book) + sum(coalesce(p.inserted, 0)) OVER (
          ORDER BY f.landed_at, f.file_path ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS table_rows
FROM files f LEFT JOIN nulls n USING (file_path) LEFT JOIN per_file p USING (file_path)
"""
