"""DuckDB reference queries for the Parquet, JSON and catalog jobs."""

from keystow.plans import sql_parts as parts
from keystow.plans.inputs import SEARCH_CONTENT

PARQUET_SCAN = "FROM people"

PARQUET_SCAN_MIXED = "FROM people_updates UNION ALL BY NAME FROM people"

PARQUET_OVERWRITE = "SELECT name, birthday, age, description, amount FROM people"

PARQUET_DECLARED_SCHEMA = """
SELECT name, birthday::DATE AS birthday, age, description FROM people_updates WHERE age IS NOT NULL
"""

PARQUET_NESTED_LISTS = """
WITH triples AS (
    SELECT DISTINCT uid AS a, key AS b, unnest(value) AS c
    FROM (SELECT uid, unnest(map_entries(properties), max_depth := 2) FROM search_log)
), inner_lists AS (
    SELECT a, b, list({'c': c} ORDER BY c) AS nest_array2 FROM triples
    WHERE a IS NOT NULL AND c IS NOT NULL GROUP BY a, b
)
SELECT a, list({'b': b, 'nest_array2': nest_array2} ORDER BY b) AS nest_array1
FROM inner_lists GROUP BY a
"""

FLATTEN_NESTED_LISTS = f"""
WITH entries AS {parts.deduplicate("nested_lists", "entry_id")},
series AS (
    SELECT entry_id, (generate_subscripts(nest_array1, 1) - 1)::INT AS b_pos,
        unnest(nest_array1) AS outer_record
    FROM entries
), trims AS (
    SELECT entry_id, b_pos, (generate_subscripts(outer_record.nest_array2, 1) - 1)::INT AS c_pos,
        unnest(outer_record.nest_array2) AS inner_record
    FROM series
)
SELECT entry_id, a, b_pos, outer_record.b, c_pos, inner_record.c
FROM entries LEFT JOIN series USING (entry_id) LEFT JOIN trims USING (entry_id, b_pos)
"""

_SEARCH_JSON = parts.json_object(
    log_id="log_id",
    received_at=parts.format_date("received_at"),
    **{name: name for name in SEARCH_CONTENT},
)

DOCUMENT_JSON = f"""
SELECT DISTINCT log_id::VARCHAR AS doc_id, {_SEARCH_JSON} AS document FROM search_log
"""

TABLE_NESTED = f"""
SELECT * EXCLUDE (log_id, received_at) REPLACE ({parts.sorted_entries("properties")})
FROM search_log
"""

_PARTITIONED = f"""(
    SELECT * REPLACE ({parts.sorted_entries("mp")}, nullif(part_key, '') AS part_key)
    FROM nested_records
)"""

TABLE_PARTITIONED = f"SELECT * EXCLUDE (change_id, batch_no) FROM {_PARTITIONED}"

TABLE_PARTITION_OVERWRITE = f"""
FROM {_PARTITIONED} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY part_key)
"""
