"""Reference SQL (DuckDB dialect) for the mapping jobs, written out for the
control table's current active product mappings."""

_MAPPED = """
  TRY_CAST(product_code AS VARCHAR) AS product_cd,
  TRY_CAST(upper(trim(currency)) AS VARCHAR) AS currency_cd,
  TRY_CAST(contract_date AS DATE) AS contract_dt,
  TRY_CAST(strftime(last_trading_date, '%Y-%m-%d') AS VARCHAR) AS last_trade_dt,
  TRY_CAST(contract_multiplier AS DECIMAL(18,6)) AS multiplier,
  TRY_CAST(tick_increment AS DOUBLE) AS tick_size,
  TRY_CAST(status AS INTEGER) AS status_cd,
  TRY_CAST(match_algo AS INTEGER) AS match_algorithm,
  TRY_CAST(product_type AS VARCHAR) AS product_type,
  TRY_CAST('R-' || report_id AS VARCHAR) AS report_ref,
  TRY_CAST(option_type AS BOOLEAN) AS option_type"""

APPLY_COLUMN_MAPPINGS = f"SELECT {_MAPPED} FROM product_staging"

MAPPED_LOAD = f"""
SELECT * EXCLUDE (_bad) FROM (SELECT {_MAPPED},
  (status IS NOT NULL AND TRY_CAST(status AS INTEGER) IS NULL)
  OR (match_algo IS NOT NULL AND TRY_CAST(match_algo AS INTEGER) IS NULL) AS _bad
  FROM product_staging) WHERE NOT _bad
"""

MAPPING_GAPS = """
WITH req(table_name, target_column) AS (VALUES
  ('product_staging', 'product_cd'), ('product_staging', 'currency_cd'),
  ('product_staging', 'contract_dt'), ('product_staging', 'status_cd'),
  ('product_staging', 'tier'), ('product_staging', 'settlement_cd'),
  ('order_book', 'order_key'), ('order_book', 'amount'), ('order_book', 'order_dt')),
cols AS (
  SELECT 'product_staging' AS table_name, column_name FROM (DESCRIBE product_staging)
  UNION ALL SELECT 'order_book', column_name FROM (DESCRIBE order_book)
),
active AS (SELECT * FROM column_mappings WHERE is_active)
SELECT table_name, 'unmapped_target' AS kind, target_column AS column_name FROM req r
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.table_name = r.table_name
                  AND a.target_column = r.target_column)
UNION
SELECT table_name, 'missing_source', source_column FROM active a
WHERE table_name IN (SELECT table_name FROM req)
  AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = a.table_name
                  AND c.column_name = a.source_column)
"""
