"""Reference SQL (DuckDB dialect) for the feed jobs that depend only on file
names, headers and landing times (record parsing is tested against a
plain-Python parser instead, since the quote-aware split needs look-ahead)."""

NAMES_CTE = """
files AS (
  SELECT file_path, min(landed_at) AS landed_at,
         count(*) FILTER (WHERE line_no > 1) AS n_records,
         max(CASE WHEN line_no = 1 THEN line END) AS header
  FROM feed_lines GROUP BY file_path
),
named AS (
  SELECT *, regexp_extract(file_path, '[^/]*$') AS base_name,
         regexp_matches(regexp_extract(file_path, '[^/]*$'), 'TRDRPT_([^_]+)_([^_]+)_([0-9]{8})') AS matched,
         regexp_extract(regexp_extract(file_path, '[^/]*$'), 'TRDRPT_([^_]+)_([^_]+)_([0-9]{8})', 1) AS ac_raw,
         regexp_extract(regexp_extract(file_path, '[^/]*$'), 'TRDRPT_([^_]+)_([^_]+)_([0-9]{8})', 2) AS sub_raw,
         regexp_extract(regexp_extract(file_path, '[^/]*$'), 'TRDRPT_([^_]+)_([^_]+)_([0-9]{8})', 3) AS date_raw
  FROM files
),
parts AS (
  SELECT file_path, landed_at, n_records, header, base_name, matched,
         CASE WHEN matched THEN upper(ac_raw) END AS asset_class,
         CASE WHEN matched THEN upper(sub_raw) END AS submitter_id,
         CASE WHEN matched THEN CAST(try_strptime(date_raw, '%Y%m%d') AS DATE) END AS file_date,
         CASE WHEN matched THEN 'TRDRPT_' || upper(ac_raw) END AS file_group
  FROM named
)"""

FEED_FILE_NAMES = f"""
WITH {NAMES_CTE}
SELECT file_path, base_name, matched, asset_class, submitter_id, file_date, file_group FROM parts
"""

FEED_FILE_ROUTES = f"""
WITH {NAMES_CTE}
SELECT file_path,
  CASE WHEN asset_class IN ('CO', 'CR', 'EQ', 'FX', 'IR') THEN 'tr_' || lower(asset_class) END AS target_table,
  replace(upper(base_name), '.ZIP', '.GZ') AS staged_name,
  'staging/trdrpt/' || replace(upper(base_name), '.ZIP', '.GZ') AS staged_path,
  'archive/trdrpt/' || submitter_id || '/' || base_name AS archive_path
FROM parts WHERE matched
"""

FEED_LAYOUT_DETECT = f"""
WITH {NAMES_CTE}, w AS (
  SELECT *, CAST(len(string_split(header, '|')) AS INTEGER) AS header_fields FROM parts
)
SELECT file_path, header_fields,
  CASE header_fields WHEN 16 THEN 1 WHEN 22 THEN 2 WHEN 25 THEN 3 END AS layout,
  CAST(CASE header_fields WHEN 16 THEN 9 WHEN 22 THEN 3 WHEN 25 THEN 0 END AS INTEGER) AS missing_fields,
  n_records
FROM w
"""

LATE_DELIVERY_REPORT = f"""
WITH {NAMES_CTE}
SELECT file_path, asset_class, submitter_id, file_date, landed_at,
  CAST(CAST(landed_at AS DATE) - file_date AS INTEGER) AS days_late,
  min(landed_at) OVER s < landed_at AS is_correction,
  max(landed_at) OVER s > landed_at AS superseded,
  n_records
FROM parts WHERE matched
WINDOW s AS (PARTITION BY asset_class, file_date, submitter_id)
"""

FEED_FILE_AUDIT_SHAPE = f"""
WITH {NAMES_CTE}
SELECT file_path AS delivery, 'parent' AS role,
       regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS file_path, base_name AS file_name,
       'STAGE' AS process_step, 'TRDRPT' AS data_stream, submitter_id || '_' || asset_class AS sub_data_stream
FROM parts WHERE matched
UNION ALL
SELECT file_path, 'child', 'staging/trdrpt', replace(upper(base_name), '.ZIP', '.GZ'),
       'STAGE', 'TRDRPT', submitter_id || '_' || asset_class
FROM parts WHERE matched
"""

SPLIT_OBJECT_PATHS = """
WITH p AS (
  SELECT DISTINCT file_path AS path FROM feed_lines
  UNION SELECT DISTINCT file_path FROM order_files
)
SELECT path, split_part(path, '/', 1) AS top,
       regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       regexp_extract(path, '[^/]*$') AS base_name,
       split_part(regexp_extract(path, '[^/]*$'), '.', 1) AS stem,
       CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.')
            THEN regexp_extract(regexp_extract(path, '[^/]*$'), '[^.]*$') END AS extension
FROM p
"""

PLAN_COPY_NAMES = """
WITH p AS (SELECT DISTINCT file_path AS path FROM feed_lines),
k AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS base,
         row_number() OVER (PARTITION BY regexp_extract(path, '[^/]*$') ORDER BY path) - 1 AS k
  FROM p
),
d AS (
  SELECT path, CASE WHEN k = 0 THEN base
                    WHEN contains(base, '.') THEN split_part(base, '.', 1) || '_' || k || '.' ||
                         substr(base, strpos(base, '.') + 1)
                    ELSE base || '_' || k END AS dest_name
  FROM k
)
SELECT path, dest_name, count(*) OVER (PARTITION BY dest_name) > 1 AS new_clash FROM d
"""
