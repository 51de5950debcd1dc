"""DuckDB SQL stating what the CSV-track and monitoring jobs
return, over the source tables registered as views under their own names.

The statements are written independently of the Spark jobs and serve as
their test oracle.  Shared steps are common table expressions; each query
constant is named for what it computes.  Report defaults are derived the way
``ratefold.plans.parameters`` derives them (busiest billing code, smallest
NPIs priced for it).
"""

from __future__ import annotations


def _json_list(text: str) -> str:
    """Elements of JSON-array text as text (a scalar gives one element)."""
    t = f"trim({text})"
    return (f"CASE WHEN {text} IS NULL OR {t} = '' OR NOT json_valid({t}) THEN NULL "
            f"WHEN json_type({t}) = 'ARRAY' THEN json_extract_string({t}, '$[*]') "
            f"WHEN json_type({t}) = 'OBJECT' THEN NULL "
            f"ELSE [json_extract_string({t}, '$')] END")


def _canonical(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+[.][0-9]+') "
            f"THEN regexp_replace(regexp_replace({text}, '0+$', ''), '[.]$', '') ELSE {text} END")


def _fails_json(text: str, parsed: str) -> str:
    return f"({text} IS NOT NULL AND trim({text}) <> '' AND {parsed} IS NULL)"


# Rate landing rows labelled with their payer by stage prefix.
LABELLED_CTE = """
labelled AS (
  SELECT source_file, line_no,
    CASE split_part(source_file, '/', 1)
      WHEN 'kestrel_health' THEN 'HEALTH_INSURANCE_PAYER'
      WHEN 'orchard_mutual' THEN CASE WHEN reporting_entity_type = '' THEN 'HEALTH_INSURANCE_PAYER'
                                      ELSE reporting_entity_type END
      ELSE reporting_entity_type END AS reporting_entity_type,
    CASE split_part(source_file, '/', 1)
      WHEN 'kestrel_health' THEN 'KESTREL_HEALTH'
      WHEN 'orchard_mutual' THEN CASE WHEN reporting_entity_name = '' THEN 'ORCHARD_MUTUAL'
                                      ELSE reporting_entity_name END
      ELSE reporting_entity_name END AS reporting_entity_name,
    name, description, negotiated_type, negotiated_rate, negotiation_arrangement, billing_code,
    billing_code_type, billing_class, service_code, expiration_date, provider_references
  FROM rate_lines)"""

# Landing rows with parsed lists and the first failing column.
CHECKED_CTE = LABELLED_CTE + f""",
parsed AS (
  SELECT *, {_json_list('provider_references')} AS refs, {_json_list('service_code')} AS svc
  FROM labelled),
checked AS (
  SELECT *, CASE
    WHEN negotiated_rate IS NOT NULL AND trim(negotiated_rate) <> ''
         AND NOT (regexp_full_match(trim(negotiated_rate), '[+-]?[0-9]+([.][0-9]+)?')
                  AND TRY_CAST(trim(negotiated_rate) AS DECIMAL(10,2)) IS NOT NULL)
      THEN 'negotiated_rate'
    WHEN expiration_date IS NOT NULL AND trim(expiration_date) <> ''
         AND NOT (regexp_full_match(trim(expiration_date), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND TRY_CAST(trim(expiration_date) AS DATE) IS NOT NULL)
      THEN 'expiration_date'
    WHEN {_fails_json('provider_references', 'refs')} THEN 'provider_references'
    WHEN {_fails_json('service_code', 'svc')} THEN 'service_code'
  END AS reason
  FROM parsed)"""

# The rates table, with the parsed service codes alongside.
RATES_CTE = CHECKED_CTE + f""",
rates_wide AS (
  SELECT reporting_entity_type, reporting_entity_name, name, description, negotiated_type,
    TRY_CAST(NULLIF(trim(negotiated_rate), '') AS DECIMAL(10,2)) AS negotiated_rate,
    negotiation_arrangement, billing_code, billing_code_type, billing_class, service_code,
    TRY_CAST(NULLIF(trim(expiration_date), '') AS DATE) AS expiration_date,
    {_canonical('gid')} AS provider_group_id, svc AS service_code_array
  FROM checked, unnest(refs) AS u(gid)
  WHERE reason IS NULL),
rates AS (
  SELECT reporting_entity_type, reporting_entity_name, name, description, negotiated_type,
    negotiated_rate, negotiation_arrangement, billing_code, billing_code_type, billing_class,
    service_code, expiration_date, provider_group_id FROM rates_wide)"""

PROVIDERS_CTE = f"""
providers AS (
  SELECT npi_el AS npi, {_canonical('provider_group_id')} AS provider_group_id, tin_type, tin_value
  FROM group_lines, unnest({_json_list('npi')}) AS u(npi_el))"""

EXPANDED_CTE = """
expanded AS (
  SELECT reporting_entity_type, reporting_entity_name, name, description, negotiated_type,
    negotiated_rate, negotiation_arrangement, billing_code, billing_code_type, billing_class,
    service_code_array, expiration_date, provider_group_id, sc AS service_code
  FROM rates_wide, unnest(service_code_array) AS u(sc))"""

CODE_CTE = """
code AS (
  SELECT billing_code FROM rate_lines WHERE billing_code IS NOT NULL
  GROUP BY billing_code ORDER BY count(*) DESC, billing_code LIMIT 1)"""

NPIS_CTE = """
npis AS (
  SELECT DISTINCT npi FROM providers
  WHERE npi IS NOT NULL AND provider_group_id IN (
    SELECT provider_group_id FROM rates WHERE billing_code = (SELECT billing_code FROM code))
  ORDER BY npi LIMIT 2)"""


def _mean(col: str) -> str:
    return f"CAST(SUM({col}) AS DOUBLE) / NULLIF(COUNT({col}), 0)"


LANDING_COLUMNS = ("reporting_entity_type, reporting_entity_name, name, description, negotiated_type, "
                   "negotiated_rate, negotiation_arrangement, billing_code, billing_code_type, "
                   "billing_class, service_code, expiration_date, provider_references")

RATES_COLUMNS = ("reporting_entity_type, reporting_entity_name, name, description, negotiated_type, "
                 "negotiated_rate, negotiation_arrangement, billing_code, billing_code_type, "
                 "billing_class, service_code, expiration_date, provider_group_id")

# -- landing ------------------------------------------------------------------

LOAD_PAYER_LANDING_SQL = f"WITH {LABELLED_CTE} SELECT source_file, line_no, {LANDING_COLUMNS} FROM labelled"

STAMP_PAYER_LABELS_SQL = """
SELECT source_file, line_no, 'HEALTH_INSURANCE_PAYER' AS reporting_entity_type,
       'KESTREL_HEALTH' AS reporting_entity_name, billing_code, negotiated_rate
FROM rate_lines"""

FILL_BLANK_LABELS_SQL = """
SELECT source_file, line_no,
  CASE WHEN reporting_entity_type = '' THEN 'HEALTH_INSURANCE_PAYER' ELSE reporting_entity_type END
    AS reporting_entity_type,
  CASE WHEN reporting_entity_name = '' THEN 'ORCHARD_MUTUAL' ELSE reporting_entity_name END
    AS reporting_entity_name
FROM rate_lines"""

LOAD_AUDIT_COUNTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT split_part(source_file, '/', 1) AS payer_prefix, count(*) AS rows_loaded,
  count(*) FILTER (WHERE reporting_entity_type = '') AS blank_type,
  count(*) FILTER (WHERE reporting_entity_type IS NULL) AS null_type,
  count(*) FILTER (WHERE reporting_entity_name IN ('KESTREL_HEALTH', 'ORCHARD_MUTUAL')) AS labelled
FROM labelled GROUP BY 1"""

DEDUPE_RATE_LINES_SQL = "SELECT DISTINCT * FROM rate_lines"

DUPLICATE_RATE_AUDIT_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT line_no) AS distinct_lines,
       count(*) - count(DISTINCT line_no) AS repeated_rows, max(line_no) AS max_line_no
FROM rate_lines GROUP BY source_file"""

FIND_MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} = '') AS empty_count, count(*) AS total_rows FROM rate_lines"
    for c in LANDING_COLUMNS.split(", "))

NULL_PERCENT_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE service_code IS NULL) / NULLIF(count(*), 0) AS null_percent
FROM rate_lines"""

REJECT_UNPARSEABLE_RATES_SQL = f"""
WITH {CHECKED_CTE}
SELECT source_file, line_no, reason,
  CASE reason WHEN 'negotiated_rate' THEN negotiated_rate WHEN 'expiration_date' THEN expiration_date
              WHEN 'provider_references' THEN provider_references ELSE service_code END AS raw_value
FROM checked WHERE reason IS NOT NULL"""

# -- rates and providers ------------------------------------------------------

BUILD_RATES_SQL = f"WITH {RATES_CTE} SELECT * FROM rates"

BUILD_PROVIDERS_SQL = f"WITH {PROVIDERS_CTE} SELECT * FROM providers"

EXPAND_SERVICE_CODES_SQL = f"WITH {RATES_CTE}, {EXPANDED_CTE} SELECT * FROM expanded"

LOOKUP_RATES_BY_CODE_SQL = f"""
WITH {RATES_CTE}, {CODE_CTE}
SELECT * FROM rates WHERE billing_code = (SELECT billing_code FROM code)"""

AVG_RATE_BY_GROUP_SQL = f"""
WITH {RATES_CTE}, {CODE_CTE}
SELECT provider_group_id, {_mean('negotiated_rate')} AS avg_rate
FROM rates WHERE billing_code = (SELECT billing_code FROM code)
GROUP BY provider_group_id ORDER BY avg_rate ASC NULLS LAST, provider_group_id ASC NULLS FIRST"""

AVG_EXPANDED_RATE_BY_GROUP_SQL = f"""
WITH {RATES_CTE}, {EXPANDED_CTE}, {CODE_CTE}
SELECT provider_group_id, {_mean('negotiated_rate')} AS avg_rate
FROM expanded WHERE billing_code = (SELECT billing_code FROM code)
GROUP BY provider_group_id ORDER BY avg_rate ASC NULLS LAST, provider_group_id ASC NULLS FIRST"""

AVG_RATE_BY_PAYER_SQL = f"""
WITH {RATES_CTE}, {CODE_CTE}
SELECT reporting_entity_name, {_mean('negotiated_rate')} AS avg_rate,
       count(negotiated_rate) AS rate_count
FROM rates WHERE billing_code = (SELECT billing_code FROM code) GROUP BY reporting_entity_name"""

TOP_K_CHEAPEST_GROUPS_SQL = f"""
WITH {RATES_CTE}, {CODE_CTE},
per_group AS (
  SELECT provider_group_id, {_mean('negotiated_rate')} AS avg_rate
  FROM rates WHERE billing_code = (SELECT billing_code FROM code) GROUP BY provider_group_id)
SELECT CAST(row_number() OVER (ORDER BY avg_rate, provider_group_id) AS BIGINT) AS rank,
       provider_group_id, avg_rate
FROM per_group WHERE avg_rate IS NOT NULL
ORDER BY avg_rate, provider_group_id LIMIT 10"""

AVG_RATE_BY_BILLING_CLASS_SQL = f"""
WITH {RATES_CTE}
SELECT billing_code, reporting_entity_name, billing_class, count(negotiated_rate) AS rate_count,
       {_mean('negotiated_rate')} AS avg_rate
FROM rates GROUP BY billing_code, reporting_entity_name, billing_class"""

CURRENT_RATES_SQL = f"""
WITH {RATES_CTE}
SELECT billing_code, provider_group_id, negotiated_rate, expiration_date, reporting_entity_name
FROM rates WHERE expiration_date >= DATE '2026-12-31'"""

CODE_COVERAGE_BY_PAYER_SQL = f"""
WITH {RATES_CTE}
SELECT reporting_entity_name, count(DISTINCT billing_code) AS codes,
       count(DISTINCT provider_group_id) AS groups, count(*) AS rate_rows
FROM rates GROUP BY reporting_entity_name"""

CROSS_PAYER_RATE_GAP_SQL = f"""
WITH {RATES_CTE},
per_code AS (
  SELECT billing_code,
    {_mean("CASE WHEN reporting_entity_name = 'KESTREL_HEALTH' THEN negotiated_rate END")} AS avg_a,
    {_mean("CASE WHEN reporting_entity_name = 'ORCHARD_MUTUAL' THEN negotiated_rate END")} AS avg_b
  FROM rates WHERE reporting_entity_name IN ('KESTREL_HEALTH', 'ORCHARD_MUTUAL')
  GROUP BY billing_code)
SELECT billing_code, avg_a, avg_b, avg_b / NULLIF(avg_a, 0.0) AS ratio
FROM per_code WHERE avg_a IS NOT NULL AND avg_b IS NOT NULL"""

RATE_DISTRIBUTION_BY_CODE_SQL = f"""
WITH {RATES_CTE}
SELECT billing_code, reporting_entity_name, count(negotiated_rate) AS rate_count,
       min(negotiated_rate) AS min_rate, max(negotiated_rate) AS max_rate,
       {_mean('negotiated_rate')} AS mean_rate,
       quantile_cont(CAST(negotiated_rate AS DOUBLE), 0.5) AS median_rate
FROM rates WHERE negotiated_rate IS NOT NULL GROUP BY billing_code, reporting_entity_name"""

UNRESOLVED_GROUP_IDS_SQL = f"""
WITH {RATES_CTE}
SELECT provider_group_id, count(*) AS rate_rows FROM rates
WHERE provider_group_id IS NULL OR provider_group_id NOT IN (
  SELECT {_canonical('provider_group_id')} FROM group_lines WHERE provider_group_id IS NOT NULL)
GROUP BY provider_group_id"""

SERVICE_CODE_RATE_SUMMARY_SQL = f"""
WITH {RATES_CTE}, {EXPANDED_CTE}
SELECT billing_code, service_code, count(*) AS rows, {_mean('negotiated_rate')} AS avg_rate
FROM expanded GROUP BY billing_code, service_code"""

GROUP_MEMBERSHIP_STATS_SQL = f"""
WITH {PROVIDERS_CTE}
SELECT npi, count(DISTINCT provider_group_id) AS groups, count(DISTINCT tin_value) AS tins,
       count(*) AS rows
FROM providers GROUP BY npi"""

COMPARE_NPI_PRICES_SQL = f"""
WITH {RATES_CTE}, {PROVIDERS_CTE}, {CODE_CTE}, {NPIS_CTE}
SELECT r.reporting_entity_type, r.reporting_entity_name, r.name, r.description, r.negotiated_type,
       r.negotiated_rate, r.negotiation_arrangement, r.billing_code, r.billing_code_type,
       r.billing_class, r.service_code, r.expiration_date, r.provider_group_id,
       p.npi, p.tin_type, p.tin_value
FROM rates r JOIN providers p ON r.provider_group_id = p.provider_group_id
WHERE r.billing_code = (SELECT billing_code FROM code) AND p.npi IN (SELECT npi FROM npis)"""

COMPARE_NPI_PRICES_BY_SERVICE_SQL = f"""
WITH {RATES_CTE}, {EXPANDED_CTE}, {PROVIDERS_CTE}, {CODE_CTE}, {NPIS_CTE}
SELECT e.*, p.npi, p.tin_type, p.tin_value
FROM expanded e JOIN providers p ON e.provider_group_id = p.provider_group_id
WHERE e.billing_code = (SELECT billing_code FROM code) AND p.npi IN (SELECT npi FROM npis)"""

NPI_PRICE_PROFILE_SQL = f"""
WITH {RATES_CTE}, {PROVIDERS_CTE}
SELECT p.npi, count(DISTINCT r.billing_code) AS codes, count(*) AS pairs,
       {_mean('r.negotiated_rate')} AS avg_rate
FROM rates r JOIN providers p ON r.provider_group_id = p.provider_group_id
GROUP BY p.npi"""

# -- ingest monitoring --------------------------------------------------------

def _status_object(col: str = "task_ret_status") -> str:
    return f"(CASE WHEN json_valid({col}) THEN json_type({col}) = 'OBJECT' ELSE false END)"


def _has_value(key: str, col: str = "task_ret_status") -> str:
    return (f"(CASE WHEN {_status_object(col)} THEN json_extract({col}, '$.{key}') IS NOT NULL "
            f"AND json_type({col}, '$.{key}') <> 'NULL' ELSE false END)")


def _eof_is_true(col: str = "task_ret_status") -> str:
    return (f"(CASE WHEN {_status_object(col)} THEN json_type({col}, '$.EOF_Reached') = 'VARCHAR' "
            f"AND json_extract_string({col}, '$.EOF_Reached') = 'True' ELSE false END)")


def _minutes(start: str, end: str) -> str:
    return f"date_diff('minute', date_trunc('minute', {start}), date_trunc('minute', {end}))"


COMPLETED_SEGMENT_COUNTS_SQL = f"""
SELECT DISTINCT data_file, task_name,
  TRY_CAST(json_extract_string(task_ret_status, '$.start_rec_num') AS BIGINT) AS start_rec_num,
  TRY_CAST(json_extract_string(task_ret_status, '$.end_rec_num') AS BIGINT) AS end_rec_num,
  TRY_CAST(json_extract_string(task_ret_status, '$.last_seg_no') AS BIGINT) AS total_no_of_segments,
  {_minutes('start_time', 'end_time')} AS elapsed,
  json_extract_string(task_ret_status, '$.Parsing_error') AS parsing_error,
  'True' AS eof_reached
FROM task_runs
WHERE {_eof_is_true()}
ORDER BY start_rec_num NULLS FIRST"""

RUNNING_TASKS_SQL = """
SELECT r.task_name, r.start_time, g.bucket, g.assigned_task_name, g.from_idx, g.to_idx,
       g.segments_record_count
FROM task_runs r JOIN task_ranges g
  ON r.data_file = g.data_file AND contains(lower(r.task_name), lower(g.assigned_task_name))
WHERE r.end_time IS NULL"""

INGESTION_ELAPSED_SQL = f"""
SELECT data_file, min(start_time) AS start_time,
       max(coalesce(end_time, TIMESTAMP '2027-01-31 00:00:00')) AS end_time,
       {_minutes('min(start_time)', "max(coalesce(end_time, TIMESTAMP '2027-01-31 00:00:00'))")}
         AS elapsed_minutes
FROM task_runs GROUP BY data_file"""

RANGES_TO_RERUN_SQL = f"""
WITH runs AS (
  SELECT data_file, lower(split_part(task_name, '$', -1)) AS task_key, end_time, task_ret_status,
    CASE WHEN end_time IS NOT NULL AND {_status_object()} AND NOT {_has_value('Parsing_error')}
         THEN TRY_CAST(CASE WHEN {_status_object()}
                            THEN json_extract_string(task_ret_status, '$.end_rec_num') END AS BIGINT) END
      AS reached
  FROM task_runs),
ranges AS (
  SELECT DISTINCT data_file, bucket, assigned_task_name, from_idx, to_idx FROM task_ranges)
SELECT g.data_file, g.bucket, g.assigned_task_name, g.from_idx, g.to_idx,
       coalesce(bool_or(r.end_time IS NULL AND r.task_key IS NOT NULL), false) AS running
FROM ranges g LEFT JOIN runs r
  ON g.data_file = r.data_file AND lower(g.assigned_task_name) = r.task_key
GROUP BY g.data_file, g.bucket, g.assigned_task_name, g.from_idx, g.to_idx
HAVING NOT coalesce(bool_or(r.reached >= g.to_idx), false)"""

TASK_FAILURE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM task_runs)
SELECT data_file, count(*) AS runs,
  count(*) FILTER (WHERE {_has_value('Parsing_error')}) AS failed,
  count(*) FILTER (WHERE end_time IS NULL) AS open,
  count(*) FILTER (WHERE task_ret_status IS NOT NULL AND NOT coalesce({_status_object()}, false))
    AS bad_status,
  count(DISTINCT task_name) AS tasks
FROM d GROUP BY data_file"""

DELETE_FILE_ROWS_SQL = """
WITH busiest AS (
  SELECT data_file FROM task_runs GROUP BY data_file
  ORDER BY count(*) DESC, data_file NULLS LAST LIMIT 1)
SELECT * FROM task_runs
WHERE data_file IS NULL OR data_file <> (SELECT data_file FROM busiest)"""

BASENAME_COLLISIONS_SQL = """
WITH names AS (SELECT DISTINCT data_file, split_part(data_file, '.', 1) AS basename FROM payer_files)
SELECT basename, count(*) AS file_count, list_sort(list(data_file)) AS files
FROM names GROUP BY basename HAVING count(*) >= 2"""
