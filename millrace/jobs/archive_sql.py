"""Reference SQL (DuckDB dialect) stating what the archive de-duplication jobs return."""

# Columns of the futures position archive; the business key is all but id.
ARCHIVE_COLUMNS = [
    "id", "report_date", "futures_expiration_date", "account_code", "contract_market_code",
    "account_type_code", "special_account_name", "owner_id", "trader_suffix", "trader_name",
    "classification_code", "country_code", "state_code", "reporting_firm_id", "long", "short",
    "commercial_flag", "notices_issued", "notices_stopped", "xfcs_bought", "xfcs_sold",
]
TEXT_KEY_COLUMNS = [
    "account_code", "contract_market_code", "account_type_code", "special_account_name",
    "owner_id", "trader_suffix", "trader_name", "classification_code", "country_code",
    "state_code", "reporting_firm_id", "commercial_flag",
]

_COLS = ", ".join(f'"{c}"' for c in ARCHIVE_COLUMNS)
_KEY = ", ".join(f'"{c}"' for c in ARCHIVE_COLUMNS[1:])
_FOLDED_KEY = ", ".join(f'lower(rtrim("{c}"))' if c in TEXT_KEY_COLUMNS else f'"{c}"'
                        for c in ARCHIVE_COLUMNS[1:])


def _dedup(key: str, lo: str, hi: str) -> str:
    return f"""
WITH r AS (
  SELECT {_COLS}, row_number() OVER (PARTITION BY {key} ORDER BY id DESC) AS rn
  FROM futures_archive WHERE report_date BETWEEN DATE '{lo}' AND DATE '{hi}'
)"""


ARCHIVE_DEDUP = _dedup(_KEY, "2023-01-01", "2025-06-30") + f"""
SELECT {_COLS} FROM futures_archive
WHERE report_date IS NULL OR report_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT {_COLS} FROM r WHERE rn = 1
"""

ARCHIVE_DEDUP_COLLATED = _dedup(_FOLDED_KEY, "2023-01-01", "2025-06-30") + f"""
SELECT {_COLS} FROM futures_archive
WHERE report_date IS NULL OR report_date NOT BETWEEN DATE '2023-01-01' AND DATE '2025-06-30'
UNION ALL
SELECT {_COLS} FROM r WHERE rn = 1
"""

ARCHIVE_DEDUP_BY_MONTH = ARCHIVE_DEDUP

ARCHIVE_DELETION_LOG = _dedup(_KEY, "2023-01-01", "2025-06-30") + f"""
SELECT {_COLS}, TIMESTAMP '2025-07-01 00:00:00' AS deleted_at FROM r WHERE rn > 1
"""

ARCHIVE_DEDUP_DAILY_RANGE = _dedup(_KEY, "2024-02-10", "2024-03-20") + """
, days AS (
  SELECT CAST(unnest(generate_series(DATE '2024-02-10', DATE '2024-03-20', INTERVAL 1 DAY)) AS DATE) AS day
), c AS (
  SELECT report_date AS day, count(*) AS rows_in_day, count(*) FILTER (WHERE rn > 1) AS dups
  FROM r GROUP BY report_date
)
SELECT d.day, coalesce(rows_in_day, 0) AS rows_in_day, coalesce(dups, 0) AS duplicates_found,
       coalesce(rows_in_day, 0) - coalesce(dups, 0) AS survivors
FROM days d LEFT JOIN c ON c.day = d.day
"""

ARCHIVE_DUPLICATE_FLAGS = f"""
SELECT id,
  CAST(row_number() OVER (PARTITION BY {_KEY} ORDER BY id DESC) AS INTEGER) AS dup_rank,
  CAST(count(*) OVER (PARTITION BY {_KEY}) AS INTEGER) AS group_size,
  row_number() OVER (PARTITION BY {_KEY} ORDER BY id DESC) > 1 AS is_duplicate
FROM futures_archive
"""

ARCHIVE_DUPLICATE_SUMMARY = f"""
WITH g AS (
  SELECT report_date, reporting_firm_id, count(*) AS n
  FROM futures_archive WHERE report_date IS NOT NULL GROUP BY {_KEY}
)
SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, reporting_firm_id,
       sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS dup_rows,
       count(*) FILTER (WHERE n > 1) AS dup_groups,
       sum(n - 1) / sum(n) AS dup_share
FROM g GROUP BY ALL
"""

MARKET_CONCENTRATION = """
WITH traders AS (
  SELECT report_date, contract_market_code, trader_name, sum(long) AS l, sum(short) AS s
  FROM (""" + ARCHIVE_DEDUP + """) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_date, contract_market_code ORDER BY l DESC NULLS LAST) AS lp,
         row_number() OVER (PARTITION BY report_date, contract_market_code ORDER BY s DESC NULLS LAST) AS sp
  FROM traders)
SELECT report_date, contract_market_code, sum(l) AS long_total, sum(s) AS short_total,
       count(*) AS traders, sum(l) FILTER (lp <= 5) / nullif(sum(l), 0) AS long_top5,
       sum(s) FILTER (sp <= 5) / nullif(sum(s), 0) AS short_top5
FROM ranked GROUP BY report_date, contract_market_code
"""
