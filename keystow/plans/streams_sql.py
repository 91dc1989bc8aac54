"""DuckDB SQL for the expected sink contents of each streaming load, computed over the full input."""

from keystow.plans import sql_parts as parts
from keystow.plans.sql_parts import HAS_PERSON_KEY, PERSON_ID

STREAM_INDEX_SKIP = f"""
SELECT doc_id, record_id, batch_no, name, {parts.format_date("birthday")} AS birthday, age,
    description, {parts.to_nearest_double("amount")} AS amount
FROM (
    SELECT {PERSON_ID} AS doc_id, * FROM (FROM people UNION ALL BY NAME FROM people_updates)
    WHERE {HAS_PERSON_KEY})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY batch_no NULLS FIRST, record_id DESC) = 1
"""

STREAM_INDEX_UPSERT = f"""
SELECT {PERSON_ID} AS doc_id, max(record_id) AS record_id, arg_max(name, record_id) AS name,
    arg_max(age, record_id) AS age, arg_max(description, record_id) AS description,
    arg_max({parts.to_nearest_double("amount")}, record_id) AS amount, arg_max(ip, record_id) AS ip
FROM people_updates WHERE {HAS_PERSON_KEY} GROUP BY doc_id
"""

STREAM_CELLS_PUT = "FROM " + parts.cells(
    parts.newest("search_log", "uid", "uid <> ''", "log_id"),
    "uid",
    "uc",
    received_at=parts.epoch_millis("received_at"),
    **{
        name: name
        for name in ("log_id", "query", "country", "province", "city", "sttime")
    },
)

STREAM_TABLE_APPEND = f"""
SELECT DISTINCT log_id,
    coalesce(({parts.parse_date("sttime")})::DATE::VARCHAR, 'unknown') AS search_day,
    uid, query, sttime
FROM search_log
"""

_DATED_QUERIES = """(
    SELECT DISTINCT log_id, received_at::DATE AS received_day, query AS text FROM search_log
)"""

STREAM_TERM_COUNTS = f"""
SELECT received_day, term, count(DISTINCT log_id) AS doc_count, count(*) AS total_count
FROM {parts.word_terms(_DATED_QUERIES)} GROUP BY received_day, term
"""
