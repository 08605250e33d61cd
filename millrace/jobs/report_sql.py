"""Reference SQL (DuckDB dialect) stating what the month-end report jobs return.

Each constant runs over views named after the input tables and is used by
the test suite to check the Spark jobs of :mod:`millrace.jobs.report`.
"""

# Eligible positions with origin and margin owed, shared by the queries below.
ELIGIBLE_CTE = """
elig AS (
  SELECT report_date, venue, market_segment, firm_id, firm_name, segregation_type,
         CASE WHEN starts_with(segregation_type, 'C') THEN 'C' ELSE 'H' END AS origin,
         CASE WHEN market_segment = 'FuturesOptions' THEN 'FO' ELSE 'Swaps' END AS segment,
         -total_margin AS tm
  FROM margin_positions
  WHERE -total_margin > 0 AND (
        (market_segment = 'FuturesOptions' AND venue IN ('NCLR', 'PCHX', 'EUCP'))
     OR (market_segment = 'IRS' AND venue IN ('NCLR', 'LNCH', 'MRDN'))
     OR (market_segment = 'CDS' AND venue IN ('NCLR', 'ATCC', 'PCHX', 'SXCC')))
)"""

NAMES_CTE = """
names AS (
  SELECT DISTINCT snapshot_date, venue, firm_id,
         rtrim(CASE WHEN parent_name IS NULL OR rtrim(parent_name) = '' THEN legal_name
                    ELSE parent_name END) AS name
  FROM firm_snapshots
),
enriched AS (
  SELECT e.*, n.name FROM elig e
  LEFT JOIN names n ON n.snapshot_date = e.report_date AND n.venue = e.venue
                   AND n.firm_id = e.firm_id
)"""

MONTH_ENDS_CTE = """
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(report_date)),
                                     date_trunc('month', max(report_date)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM margin_positions
),
month_ends AS (
  SELECT month, CAST(last_day(month) - INTERVAL (CASE dayofweek(last_day(month))
                 WHEN 6 THEN 1 WHEN 0 THEN 2 ELSE 0 END) DAY AS DATE) AS last_weekday
  FROM months
)"""

FIRM_TOTALS_CTE = """
firm_totals AS (
  SELECT report_date, name,
         CAST(sum(CASE WHEN market_segment = 'FuturesOptions' THEN tm END) AS DECIMAL(38,2)) AS cfo,
         CAST(sum(CASE WHEN market_segment IN ('IRS', 'CDS') THEN tm END) AS DECIMAL(38,2)) AS cswaps
  FROM enriched WHERE origin = 'C'
  GROUP BY report_date, name
),
firm_totals3 AS (
  SELECT *, CASE WHEN cfo IS NULL AND cswaps IS NULL THEN NULL
                 ELSE coalesce(cfo, 0) + coalesce(cswaps, 0) END AS ctot
  FROM firm_totals
)"""

RANKED_CTE = """
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY report_date ORDER BY cfo DESC NULLS LAST, name ASC NULLS FIRST) AS fo_pos,
    row_number() OVER (PARTITION BY report_date ORDER BY cswaps DESC NULLS LAST, name ASC NULLS FIRST) AS swaps_pos,
    row_number() OVER (PARTITION BY report_date ORDER BY ctot DESC NULLS LAST, name ASC NULLS FIRST) AS tot_pos
  FROM firm_totals3
),
shares AS (
  SELECT report_date AS date,
    CAST(sum(CASE WHEN fo_pos <= 5 THEN cfo END) AS DOUBLE) / CAST(sum(cfo) AS DOUBLE) AS fo_top5,
    CAST(sum(CASE WHEN swaps_pos <= 5 THEN cswaps END) AS DOUBLE) / CAST(sum(cswaps) AS DOUBLE) AS swaps_top5,
    CAST(sum(CASE WHEN tot_pos <= 5 THEN ctot END) AS DOUBLE) / CAST(sum(ctot) AS DOUBLE) AS total_top5
  FROM ranked GROUP BY report_date
)"""

SEGMENT_TOTALS_CTE = """
seg AS (
  SELECT report_date AS date,
    CAST(sum(CASE WHEN origin = 'C' AND market_segment = 'CDS' THEN tm END) AS DECIMAL(38,2)) AS cds_c,
    CAST(sum(CASE WHEN origin = 'H' AND market_segment = 'CDS' THEN tm END) AS DECIMAL(38,2)) AS cds_h,
    CAST(sum(CASE WHEN origin = 'C' AND market_segment = 'IRS' THEN tm END) AS DECIMAL(38,2)) AS irs_c,
    CAST(sum(CASE WHEN origin = 'H' AND market_segment = 'IRS' THEN tm END) AS DECIMAL(38,2)) AS irs_h,
    CAST(sum(CASE WHEN origin = 'C' AND market_segment = 'FuturesOptions' THEN tm END) AS DECIMAL(38,2)) AS fo_c,
    CAST(sum(CASE WHEN origin = 'H' AND market_segment = 'FuturesOptions' THEN tm END) AS DECIMAL(38,2)) AS fo_h
  FROM enriched GROUP BY report_date
  HAVING count(CASE WHEN origin = 'C' THEN 1 END) > 0
),
seg2 AS (
  SELECT *,
    CASE WHEN cds_c IS NULL AND cds_h IS NULL THEN NULL ELSE coalesce(cds_c, 0) + coalesce(cds_h, 0) END AS cds,
    CASE WHEN irs_c IS NULL AND irs_h IS NULL THEN NULL ELSE coalesce(irs_c, 0) + coalesce(irs_h, 0) END AS irs,
    CASE WHEN fo_c IS NULL AND fo_h IS NULL THEN NULL ELSE coalesce(fo_c, 0) + coalesce(fo_h, 0) END AS futures
  FROM seg
),
seg3 AS (
  SELECT *, CASE WHEN cds IS NULL AND (irs + futures) IS NULL THEN NULL
                 ELSE coalesce(cds, 0) + coalesce(irs + futures, 0) END AS total
  FROM seg2
)"""

CONCENTRATION_REPORT = f"""
WITH {ELIGIBLE_CTE}, {MONTH_ENDS_CTE},
elig_me AS (SELECT * FROM elig WHERE report_date IN (SELECT last_weekday FROM month_ends)),
{NAMES_CTE.replace('FROM elig e', 'FROM elig_me e')}, {FIRM_TOTALS_CTE}, {RANKED_CTE}, {SEGMENT_TOTALS_CTE}
SELECT s.date, total, futures, cds, irs, fo_c, fo_h, cds_c, cds_h, irs_c, irs_h,
       fo_top5, swaps_top5, total_top5
FROM seg3 s LEFT JOIN shares h ON h.date = s.date
"""

CLASSIFY_POSITIONS = """
SELECT report_date, venue, market_segment, firm_id, firm_name,
       CASE WHEN starts_with(segregation_type, 'C') THEN 'C' ELSE 'H' END AS origin,
       CASE WHEN market_segment IN ('IRS', 'CDS') THEN 'Swaps'
            WHEN market_segment = 'FuturesOptions' THEN 'FO' END AS segment,
       -total_margin AS tm
FROM margin_positions
"""

ELIGIBLE_POSITIONS = f"""
WITH {ELIGIBLE_CTE}
SELECT report_date, venue, market_segment, firm_id, firm_name, origin, segment, tm FROM elig
"""

POSITIONS_WITH_PARENT = f"""
WITH {ELIGIBLE_CTE}, {NAMES_CTE}
SELECT report_date, venue, market_segment, firm_id, origin, tm, name FROM enriched
"""

FIRM_CUSTOMER_TOTALS = f"""
WITH {ELIGIBLE_CTE}, {NAMES_CTE}, {FIRM_TOTALS_CTE}
SELECT report_date, name, cfo, cswaps, CAST(ctot AS DECIMAL(38,2)) AS ctot FROM firm_totals3
"""

TOP5_SHARES = f"""
WITH {ELIGIBLE_CTE}, {NAMES_CTE}, {FIRM_TOTALS_CTE}, {RANKED_CTE}
SELECT date, fo_top5, swaps_top5, total_top5 FROM shares
"""

SEGMENT_ORIGIN_TOTALS = f"""
WITH {ELIGIBLE_CTE}, {NAMES_CTE}, {SEGMENT_TOTALS_CTE}
SELECT date, cds, irs, futures, CAST(total AS DECIMAL(38,2)) AS total,
       cds_c, cds_h, irs_c, irs_h, fo_c, fo_h
FROM seg3
"""

FIRM_RANK_MASK = f"""
WITH {ELIGIBLE_CTE}, {NAMES_CTE}, {FIRM_TOTALS_CTE}, {RANKED_CTE}
SELECT report_date AS date, name, cfo, cswaps, CAST(ctot AS DECIMAL(38,2)) AS ctot,
       CAST(fo_pos AS INTEGER) AS fo_pos, CAST(swaps_pos AS INTEGER) AS swaps_pos,
       CAST(tot_pos AS INTEGER) AS tot_pos,
       CASE WHEN fo_pos <= 5 THEN cfo END AS fo_sel,
       CASE WHEN swaps_pos <= 5 THEN cswaps END AS swaps_sel,
       CAST(CASE WHEN tot_pos <= 5 THEN ctot END AS DECIMAL(38,2)) AS tot_sel
FROM ranked
"""

SEGMENT_VENUE_FREQUENCY = f"""
WITH {ELIGIBLE_CTE},
c AS (SELECT report_date, market_segment, venue, count(*) AS frequency
      FROM elig GROUP BY ALL)
SELECT report_date, market_segment, venue, frequency,
       100.0 * frequency / sum(frequency) OVER (PARTITION BY report_date) AS percent,
       sum(frequency) OVER (PARTITION BY report_date ORDER BY market_segment, venue
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_frequency,
       100.0 * sum(frequency) OVER (PARTITION BY report_date ORDER BY market_segment, venue
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             / sum(frequency) OVER (PARTITION BY report_date) AS cum_percent
FROM c
"""

ORIGIN_PIVOT = f"""
WITH {ELIGIBLE_CTE}
SELECT report_date, segment,
       CAST(coalesce(sum(CASE WHEN origin = 'C' THEN tm END), 0) AS DECIMAL(38,2)) AS c,
       CAST(coalesce(sum(CASE WHEN origin = 'H' THEN tm END), 0) AS DECIMAL(38,2)) AS h
FROM elig GROUP BY report_date, segment
"""

DAILY_MARGIN_TOTALS = f"""
WITH {ELIGIBLE_CTE}
SELECT report_date,
  CAST(coalesce(sum(CASE WHEN market_segment = 'FuturesOptions' THEN tm END), 0) AS DECIMAL(38,2)) AS fo,
  CAST(coalesce(sum(CASE WHEN market_segment IN ('IRS', 'CDS') THEN tm END), 0) AS DECIMAL(38,2)) AS swaps,
  CAST(coalesce(sum(CASE WHEN origin = 'C' THEN tm END), 0) AS DECIMAL(38,2)) AS customer,
  CAST(coalesce(sum(CASE WHEN origin = 'H' THEN tm END), 0) AS DECIMAL(38,2)) AS house,
  CAST(coalesce(sum(tm), 0) AS DECIMAL(38,2)) AS total,
  count(*) AS n_rows
FROM elig GROUP BY report_date
"""

TOP_FIRMS_PER_SEGMENT = f"""
WITH {ELIGIBLE_CTE},
s AS (SELECT report_date, segment, firm_name, sum(tm) AS margin
      FROM elig WHERE origin = 'C' AND firm_name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY report_date, segment
                                   ORDER BY margin DESC NULLS LAST, firm_name) AS rank FROM s)
SELECT report_date, segment, CAST(rank AS INTEGER) AS rank, firm_name,
       CAST(margin AS DECIMAL(38,2)) AS margin
FROM r WHERE rank <= 5
"""

TOP_POSITION_ROWS = f"""
WITH {ELIGIBLE_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY tm DESC NULLS LAST,
        firm_id ASC NULLS FIRST, venue ASC NULLS FIRST, market_segment ASC NULLS FIRST,
        segregation_type ASC NULLS FIRST) AS rank FROM elig)
SELECT report_date, CAST(rank AS INTEGER) AS rank, venue, market_segment, firm_id, origin, tm
FROM r WHERE rank <= 5
"""

MONTH_END_WEEKDAYS = f"""
WITH {MONTH_ENDS_CTE}
SELECT month, last_weekday FROM month_ends
"""

BUSINESS_DAY_CALENDAR = f"""
WITH {MONTH_ENDS_CTE},
days AS (
  SELECT CAST(unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM margin_positions
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(isodow(date) AS INTEGER) AS weekday,
       date IN (SELECT last_weekday FROM month_ends) AS is_month_end,
       date IN (SELECT report_date FROM margin_positions WHERE report_date IS NOT NULL) AS has_rows
FROM days WHERE isodow(date) <= 5
"""

FIRM_SNAPSHOT_ON_DATE = """
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
),
month_ends AS (
  SELECT CAST(last_day(month) - INTERVAL (CASE dayofweek(last_day(month))
           WHEN 6 THEN 1 WHEN 0 THEN 2 ELSE 0 END) DAY AS DATE) AS d
  FROM months
)
SELECT * FROM firm_snapshots WHERE snapshot_date IN (SELECT d FROM month_ends)
"""

UNMATCHED_POSITION_FIRMS = f"""
WITH {ELIGIBLE_CTE}, {MONTH_ENDS_CTE},
u AS (
  SELECT * FROM elig e
  WHERE report_date IN (SELECT last_weekday FROM month_ends)
    AND NOT EXISTS (SELECT 1 FROM firm_snapshots f WHERE f.snapshot_date = e.report_date
                    AND f.venue = e.venue AND f.firm_id = e.firm_id)
)
SELECT report_date, venue, firm_id, count(*) AS n_rows, CAST(sum(tm) AS DECIMAL(38,2)) AS tm,
       report_date IN (SELECT snapshot_date FROM firm_snapshots) AS date_has_snapshot
FROM u GROUP BY report_date, venue, firm_id
"""

CONCENTRATION_SHARE_CHANGE = f"""
SELECT date, fo_top5, swaps_top5, total_top5,
       fo_top5 - lag(fo_top5) OVER (ORDER BY date) AS fo_top5_change,
       swaps_top5 - lag(swaps_top5) OVER (ORDER BY date) AS swaps_top5_change,
       total_top5 - lag(total_top5) OVER (ORDER BY date) AS total_top5_change
FROM ({CONCENTRATION_REPORT})
"""

EXCLUDED_POSITIONS_SUMMARY = """
WITH r AS (
  SELECT CAST(date_trunc('month', report_date) AS DATE) AS month, -total_margin AS tm,
    CASE WHEN total_margin IS NULL THEN 'no_margin'
         WHEN -total_margin <= 0 THEN 'not_owed'
         WHEN market_segment IS NULL OR market_segment NOT IN ('FuturesOptions', 'IRS', 'CDS')
           THEN 'unknown_segment'
         WHEN NOT ((market_segment = 'FuturesOptions' AND venue IN ('NCLR', 'PCHX', 'EUCP'))
                OR (market_segment = 'IRS' AND venue IN ('NCLR', 'LNCH', 'MRDN'))
                OR (market_segment = 'CDS' AND venue IN ('NCLR', 'ATCC', 'PCHX', 'SXCC')))
           THEN 'venue_not_allowed' END AS reason
  FROM margin_positions
)
SELECT month, reason, count(*) AS n_rows, CAST(sum(tm) AS DECIMAL(38,2)) AS tm
FROM r WHERE reason IS NOT NULL GROUP BY month, reason
"""

FIRM_NAME_PERIODS = """
WITH names AS (
  SELECT DISTINCT snapshot_date AS d, venue, firm_id,
         rtrim(CASE WHEN coalesce(trim(parent_name), '') = '' THEN legal_name ELSE parent_name END) AS name
  FROM firm_snapshots),
calendar AS (SELECT d, row_number() OVER (ORDER BY d) AS n FROM (SELECT DISTINCT d FROM names)),
runs AS (
  SELECT names.*, n - row_number() OVER (PARTITION BY venue, firm_id, name ORDER BY n) AS run
  FROM names JOIN calendar USING (d))
SELECT venue, firm_id, name, min(d) AS valid_from, max(d) AS valid_to, count(*) AS snapshots,
       max(d) = (SELECT max(d) FROM calendar) AS is_current
FROM runs GROUP BY venue, firm_id, name, run
"""

_AMOUNTS = ("total", "futures", "cds", "irs", "fo_c", "fo_h", "cds_c", "cds_h", "irs_c", "irs_h")
_SHARES = ("fo_top5", "swaps_top5", "total_top5")

CONCENTRATION_REPORT_FORMATTED = (
    "SELECT strftime(date, '%m/%d/%Y') AS date, "
    + ", ".join(f"format('{{:,}}', CAST(round({c}) AS HUGEINT)) AS {c}" for c in _AMOUNTS) + ", "
    + ", ".join(f"format('{{:.1f}}%', round({c} * 100, 1)) AS {c}" for c in _SHARES)
    + " FROM (" + CONCENTRATION_REPORT + ")")
