"""DuckDB reference queries for the individual index load steps."""

from keystow.plans import sql_parts as parts
from keystow.plans.index_loads_sql import replacing, merge_skip_sql, upsert_by_name_sql
from keystow.plans.sql_parts import (
    HAS_NAME,
    HAS_PERSON_KEY,
    PERSON_ID,
    newest,
    normalize_person_rows,
)

_EXPORT = normalize_person_rows(
    newest("people", "name", HAS_NAME), "birthday", keep_null=True
)
_UPDATES = normalize_person_rows(
    newest("people_updates", "name", HAS_NAME), "birthday", "updated_at", keep_null=True
)

ID_SINGLE = """
SELECT DISTINCT id::VARCHAR AS doc_id, change_id, id FROM nested_records WHERE id IS NOT NULL
"""

ID_COMPOSITE = f"""
SELECT DISTINCT {PERSON_ID} AS uniqueId, record_id, name, {parts.format_date("birthday")} AS birthday
FROM people WHERE {HAS_PERSON_KEY}
"""

NORMALIZE_TYPES = "SELECT DISTINCT * FROM " + normalize_person_rows(
    "people_updates", "birthday", "updated_at"
)

FORMAT_TIMESTAMP = f"""
SELECT DISTINCT record_id, {parts.format_date("birthday")} AS birthday FROM people
"""

DECIMAL_TO_DOUBLE = f"""
SELECT DISTINCT record_id, {parts.to_nearest_double("amount")} AS amount FROM people
"""

PARSE_DATES = f"""
SELECT log_id, sttime,
    CASE WHEN sttime IS NULL THEN 'missing' WHEN parsed IS NULL THEN 'invalid'
        WHEN regexp_full_match(sttime, '-?[0-9]+') THEN 'epoch'
        WHEN length(sttime) = 10 THEN 'day' WHEN length(sttime) = 19 THEN 'seconds'
        ELSE 'millis' END AS date_form,
    {parts.epoch_millis("parsed")} AS epoch_ms
FROM (SELECT DISTINCT log_id, sttime, {parts.parse_date("sttime")} AS parsed FROM search_log)
"""

DATE_SUFFIX_COLUMNS = f"""
SELECT DISTINCT * REPLACE (
    {parts.parse_date("joined__date")} AS joined__date,
    {parts.parse_date("seen__date")} AS seen__date)
FROM people_updates
"""

KEY_EXISTS = f"""
SELECT DISTINCT record_id, {PERSON_ID} AS doc_id, batch_no, name FROM people_updates
WHERE {HAS_PERSON_KEY} AND doc_id IN (SELECT {PERSON_ID} FROM people WHERE {HAS_PERSON_KEY})
"""

DISTINCT_ROWS = f"""
SELECT min(log_id) AS first_log_id, query, uid, country, province, city, sttime,
    {parts.sorted_entries("properties")}, intension, count(*) AS row_count
FROM search_log GROUP BY ALL
"""

LAST_PER_KEY = """
FROM kv_pairs QUALIFY row_number() OVER (PARTITION BY rowkey ORDER BY pair_id DESC) = 1
"""

MERGE_SKIP = merge_skip_sql(_EXPORT, _UPDATES)

MERGE_REPLACE = replacing(_EXPORT, _UPDATES)

MERGE_UPSERT = upsert_by_name_sql(
    f"(SELECT * EXCLUDE (doc_id) FROM {newest('people', 'name', HAS_NAME)})",
    keep_null_dates=True,
)
