"""Reference SQL (DuckDB dialect) stating what the product rule jobs return."""

_MANDATORY_TEXT = ["currency", "product_code", "instrument_code", "product_description",
                   "product_type", "exchange_code", "negative_price_eligibility", "report_id",
                   "status", "match_algo", "settlement_method", "flex_indicator", "uic_type"]
_MANDATORY = ["currency", "product_code", "instrument_code", "product_description", "product_type",
              "contract_date", "exchange_code", "contract_multiplier", "clearing_business_date",
              "last_trading_date", "negative_price_eligibility", "report_id", "status",
              "match_algo", "settlement_method", "tick_increment", "flex_indicator", "uic_type"]
_DOMAINS = [("option_type", "0, 1"), ("product_type", "'FUT', 'OOF', 'OOC', 'CMDTYSWAP', 'MLEG'"),
            ("negative_price_eligibility", "'Y', 'N'"), ("status", "'1', '5', '6'"),
            ("match_algo", "'101', '102', '103', '104', '105'"), ("settlement_method", "'C', 'P'"),
            ("flex_indicator", "'Y', 'N'"), ("uic_type", "'1', '2'")]


def _missing(c: str) -> str:
    if c in _MANDATORY_TEXT:
        return f"({c} IS NULL OR rtrim({c}) = '')"
    return f"({c} IS NULL)"


def _outside(c: str, values: str) -> str:
    return f"coalesce({c} NOT IN ({values}), false)"


_M_NAMES = " || ".join(f"CASE WHEN {_missing(c)} THEN ' [{c}] ' ELSE '' END" for c in _MANDATORY)
_D_NAMES = " || ".join(f"CASE WHEN {_outside(c, v)} THEN ' [{c}] ' ELSE '' END" for c, v in _DOMAINS)
_M_ANY = " OR ".join(_missing(c) for c in _MANDATORY)
_D_ANY = " OR ".join(_outside(c, v) for c, v in _DOMAINS)


def _hits(names: str, rule_id: int, prefix: str) -> str:
    return f"""
SELECT DISTINCT audit_id, report_id, CAST({rule_id} AS SMALLINT) AS rule_id, submitter_id,
       business_date, TIMESTAMP '2025-07-01 00:00:00' AS inserted_at, '{prefix}' || n AS message
FROM (SELECT *, {names} AS n FROM product_staging) WHERE n <> ''
"""


MANDATORY_COLUMN_HITS = _hits(_M_NAMES, 1, "The file contains records with values missing for "
                              "Mandatory Columns. Missing values found in columns - ")
DOMAIN_VALUE_HITS = _hits(_D_NAMES, 2, "The table contains records with invalid values for the "
                          "specified columns. Invalid values found in columns - ")

LOAD_VERDICTS = f"""
SELECT audit_id, count(*) FILTER (WHERE {_M_ANY}) AS mandatory_hits,
       count(*) FILTER (WHERE {_D_ANY}) AS domain_hits,
       CASE WHEN count(*) FILTER (WHERE {_M_ANY}) > 0 THEN 'reject'
            WHEN count(*) FILTER (WHERE {_D_ANY}) > 0 THEN 'accept_with_report'
            ELSE 'accept' END AS verdict
FROM product_staging GROUP BY audit_id
"""

_REASONS = ", ".join(
    [f"CASE WHEN {_missing(c)} THEN '{c}:missing' END" for c in _MANDATORY]
    + [f"CASE WHEN {_outside(c, v)} THEN '{c}:domain' END" for c, v in _DOMAINS]
    + ["CASE WHEN last_trading_date < contract_date THEN 'last_trading_date:range' END",
       "CASE WHEN contract_multiplier <= 0 THEN 'contract_multiplier:range' END",
       "CASE WHEN tick_increment <= 0 THEN 'tick_increment:range' END"])

QUARANTINE_ROWS = f"""
SELECT audit_id, report_id, product_code,
       CASE WHEN r = '' THEN 'loaded' ELSE 'quarantined' END AS outcome, nullif(r, '') AS reasons
FROM (SELECT *, concat_ws(',', {_REASONS}) AS r FROM product_staging)
"""

VALIDATE_THEN_LOAD = f"""
WITH rejected AS (SELECT DISTINCT audit_id FROM product_staging WHERE {_M_ANY}),
acc AS (SELECT * FROM product_staging WHERE audit_id NOT IN (SELECT audit_id FROM rejected)),
last AS (SELECT submitter_id, business_date, max(audit_id) AS last_id FROM acc GROUP BY ALL)
SELECT a.audit_id, report_id, a.submitter_id, a.business_date, product_code, currency, product_type,
       status, contract_date, last_trading_date, contract_multiplier
FROM acc a JOIN last l ON a.submitter_id IS NOT DISTINCT FROM l.submitter_id
  AND a.business_date IS NOT DISTINCT FROM l.business_date AND a.audit_id = l.last_id
"""

RULE_HITS = MANDATORY_COLUMN_HITS + " UNION ALL " + DOMAIN_VALUE_HITS

PARSED_RULE_SPECS = """
WITH s AS (
  SELECT spec_id, table_name,
         CASE WHEN json_valid(rules_json) THEN from_json(rules_json,
           '[{"ColumnName": "VARCHAR", "ExpectedDataType": "VARCHAR", "ValidValues": "VARCHAR"}]')
         END AS rules
  FROM rule_specs
),
good AS (
  SELECT spec_id, table_name, unnest(rules) AS r,
         unnest(range(1, len(rules) + 1)) AS position
  FROM s WHERE rules IS NOT NULL
)
SELECT spec_id, table_name, CAST(position AS INTEGER) AS position, r.ColumnName AS column_name,
       r.ExpectedDataType AS expected_type, r.ValidValues AS valid_values,
       CAST(len(list_filter(list_transform(string_split(coalesce(r.ValidValues, ''), ','),
                                           lambda x: trim(x)), lambda x: x <> '')) AS INTEGER)
         AS n_values,
       true AS parse_ok
FROM good
UNION ALL
SELECT spec_id, table_name, NULL, NULL, NULL, NULL, NULL, false FROM s WHERE rules IS NULL
"""
