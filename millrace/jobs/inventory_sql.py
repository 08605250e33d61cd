"""Reference SQL (DuckDB dialect) stating what the inventory jobs return."""

JOB_TAG_COLUMNS = """
SELECT name,
  coalesce(tags['CostCenter'], '') AS tag_CostCenter, coalesce(tags['DataClass'], '') AS tag_DataClass,
  coalesce(tags['Env'], '') AS tag_Env, coalesce(tags['Name'], '') AS tag_Name,
  coalesce(tags['Owner'], '') AS tag_Owner, coalesce(tags['Team'], '') AS tag_Team
FROM job_inventory
"""

JOBS_LATEST_RUN = """
WITH last AS (
  SELECT job_name, arg_max_null(run_id, (started_on, run_id)) AS run_id FROM job_runs GROUP BY job_name
)
SELECT j.name, r.run_id IS NOT NULL AS has_run, r.run_id AS last_run_id, r.state AS last_state,
       r.started_on AS last_started_on, r.completed_on AS last_completed_on, r.error AS last_error
FROM job_inventory j LEFT JOIN last l ON l.job_name = j.name
LEFT JOIN job_runs r ON r.run_id = l.run_id
"""

FLATTEN_JOB_INVENTORY = """
SELECT name, coalesce(role, 'N/A') AS role, coalesce(version, 'N/A') AS version,
  coalesce(worker_type, 'N/A') AS worker_type, coalesce(workers, 0) AS workers,
  coalesce(command.name, 'N/A') AS command_name,
  coalesce(command.script_location, 'N/A') AS script_location,
  coalesce(command.python_version, 'N/A') AS python_version,
  CASE WHEN command IS NULL THEN 'No' ELSE 'Yes' END AS has_command,
  CAST(coalesce(cardinality(tags), 0) AS INTEGER) AS tag_count,
  CASE WHEN tags['Name'] IS NULL OR rtrim(tags['Name']) = '' THEN name ELSE tags['Name'] END AS display_name
FROM job_inventory
"""

FILTER_JOB_INVENTORY = """
SELECT * FROM (
  SELECT name, role, version,
         CASE WHEN version IS NULL THEN 0.9 ELSE TRY_CAST(trim(version) AS DOUBLE) END AS version_num
  FROM job_inventory)
WHERE role = 'etl-loader-role' AND contains(name, 'load') AND version_num < 3.0
"""

JOB_RUN_SUMMARY = """
SELECT job_name, CAST(date_trunc('month', started_on) AS DATE) AS month, count(*) AS runs,
  count(*) FILTER (WHERE state IN ('FAILED', 'TIMEOUT')) AS failed,
  count(*) FILTER (WHERE state = 'SUCCEEDED') AS succeeded,
  avg(epoch_us(completed_on) - epoch_us(started_on)) / 1e6 AS avg_seconds,
  arg_max_null(error, (started_on, run_id)) FILTER (WHERE state IN ('FAILED', 'TIMEOUT')) AS last_error
FROM job_runs GROUP BY ALL
"""

SEARCH_FIREWALL_CIDR = """
WITH p AS (SELECT group_id, group_name, unnest(permissions) AS p FROM security_groups),
r AS (SELECT group_id, group_name, p.protocol AS protocol, p.from_port AS from_port,
             p.to_port AS to_port, unnest(p.ranges) AS r FROM p)
SELECT group_id, group_name, protocol,
  CASE WHEN protocol = '-1' OR from_port IS NULL THEN 'All'
       WHEN from_port = to_port THEN CAST(from_port AS VARCHAR)
       ELSE from_port || '-' || to_port END AS port_range,
  r.description AS description
FROM r WHERE r.cidr = '10.0.0.0/8'
"""

LOOKUP_GROUPS_BY_ID_OR_NAME = """
WITH terms AS (
  SELECT * FROM (VALUES ('default'), ('DEFAULT'), ('sg-00000000000000000'), ('no-such-group')) t(term)
  UNION SELECT min(group_id) FROM security_groups
),
by_id AS (SELECT t.term, g.group_id, 'id' AS matched_by FROM terms t JOIN security_groups g ON g.group_id = t.term),
tags AS (SELECT group_id, unnest(tags) AS t FROM security_groups),
by_name AS (
  SELECT DISTINCT t.term, g.group_id, 'name' AS matched_by FROM terms t
  JOIN tags g ON g.t.key = 'Name' AND g.t.value = t.term
  WHERE t.term NOT IN (SELECT term FROM by_id)
)
SELECT * FROM by_id UNION ALL SELECT * FROM by_name
UNION ALL SELECT term, NULL, 'missing' FROM terms
WHERE term NOT IN (SELECT term FROM by_id) AND term NOT IN (SELECT term FROM by_name)
"""

EXPORT_CSV_BY_KEY = """
SELECT coalesce(regexp_replace(role, '[^A-Za-z0-9_-]', '_', 'g'), 'none') || '.csv' AS file_name,
       count(*) AS n_rows
FROM job_inventory GROUP BY 1
"""

EDIT_JOB_TAGS = """
WITH e AS (SELECT name, coalesce(map_entries(tags), []) AS es FROM job_inventory),
f AS (SELECT name, list_filter(es, lambda x: NOT coalesce(lower(x.key) = 'owner' AND rtrim(x.value) = '', false)) AS es FROM e),
g AS (SELECT name, list_transform(es, lambda x: {'key': x.key, 'value': CASE WHEN x.key = 'Env' AND upper(x.value) = 'DEV' THEN '' ELSE x.value END}) AS es FROM f),
h AS (SELECT name, list_append(list_filter(es, lambda x: x.key <> 'DataClass'), {'key': 'DataClass', 'value': 'internal'}) AS es FROM g)
SELECT name, map_from_entries(es) AS tags FROM h
"""
