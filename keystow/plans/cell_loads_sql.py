"""DuckDB reference queries for the wide-column table jobs."""

from keystow.plans import sql_parts as parts
from keystow.plans.sql_parts import CURRENT_CELLS, HAS_NAME, cells, newest, deduplicate

_EXPORT = newest("people", "name", HAS_NAME)
_UPDATES = newest("people_updates", "name", HAS_NAME)

_PERSON_VALUES = {
    "birthday": parts.epoch_millis("birthday"),
    **{name: name for name in ("age", "description", "amount")},
}
_EXPORT_VALUES = {"record_id": "record_id", **_PERSON_VALUES}
_UPDATE_VALUES = {
    **_EXPORT_VALUES,
    "updated_at": parts.epoch_millis("updated_at"),
    **{name: name for name in ("batch_no", "ip", "joined__date", "seen__date")},
}


def _struct_json_sql(struct_expr: str, **fields: str) -> str:
    return f"CASE WHEN {struct_expr} IS NOT NULL THEN ({parts.json_object(**fields)})::JSON END"


def _upsert_into_dump_sql(incoming_sql: str) -> str:
    return f"""
        SELECT row_key, family, qualifier, coalesce(put.value, stored.value) AS value
        FROM {CURRENT_CELLS} AS stored FULL JOIN {incoming_sql} AS put USING (row_key, family, qualifier)
    """


LOAD_CELLS = "FROM " + cells(_EXPORT, "name", "uc", **_EXPORT_VALUES)

LOAD_CELLS_EXISTING = _upsert_into_dump_sql(
    cells(_UPDATES, "name", "uc", **_UPDATE_VALUES)
)

MERGE_CELLS = _upsert_into_dump_sql(cells(_EXPORT, "name", "uc", **_EXPORT_VALUES))

LOAD_CELLS_NESTED = "FROM " + cells(
    newest("nested_records", "id", "id IS NOT NULL", "change_id"),
    "id",
    "nested",
    **{name: name for name in ("change_id", "batch_no", "str", "part_key")},
    mp="to_json(mp)",
    lst="to_json(lst)",
    strct=_struct_json_sql("strct", a="strct.a", b="strct.b"),
)

PAIRS_TO_CELLS = "FROM " + cells(
    newest("kv_pairs", "rowkey", "rowkey <> ''", "pair_id"),
    "rowkey",
    "column_family",
    column_qualifier="source.value",
)

CELLS_WRITE = f"""
FROM {cells(_EXPORT, "name", "export", **_EXPORT_VALUES)}
UNION ALL FROM {cells(_UPDATES, "name", "update", **_UPDATE_VALUES)}
"""

CELLS_WRITE_FAMILIES = f"""
SELECT * EXCLUDE (cell_id) FROM {CURRENT_CELLS}
WHERE row_key <> '' AND family IN ('uc', 'ext', '01')
"""

CELL_BYTES = """
SELECT DISTINCT cell_id, hex(encode(row_key)) AS row_key_hex, hex(encode(family)) AS family_hex,
    hex(encode(qualifier)) AS qualifier_hex, hex(encode(value)) AS value_hex,
    strlen(row_key || family || qualifier || value) AS byte_count
FROM stored_cells
"""

CELL_STRINGS = f"""
SELECT DISTINCT record_id, coalesce(COLUMNS(* EXCLUDE (record_id))::VARCHAR, '')
FROM (
    SELECT * REPLACE (
        {parts.epoch_millis("updated_at")} AS updated_at,
        {parts.epoch_millis("birthday")} AS birthday)
    FROM people_updates)
"""

_TRIMS = f"[{_struct_json_sql('item', c='item.c')} FOR item IN series.nest_array2]"
_SERIES = f"[{_struct_json_sql('series', b='series.b', nest_array2=_TRIMS)} FOR series IN nest_array1]"

ROWS_TO_CELLS = "FROM " + cells(
    deduplicate("nested_lists", "entry_id"),
    "entry_id",
    "uc",
    a="a",
    nest_array1=f"to_json({_SERIES})",
)

CELLS_TO_ROWS = rf"""
WITH texts AS (
    SELECT row_key,
        nullif(any_value(value) FILTER (qualifier = 'birthday'), '') AS birthday_text,
        nullif(any_value(value) FILTER (qualifier = 'age'), '') AS age_text,
        nullif(any_value(value) FILTER (qualifier = 'description'), '') AS description,
        nullif(any_value(value) FILTER (qualifier = 'amount'), '') AS amount_text
    FROM {CURRENT_CELLS} WHERE family = 'uc' GROUP BY row_key
)
SELECT row_key,
    CASE WHEN regexp_full_match(birthday_text, '-?\d+')
        THEN {parts.parse_date("birthday_text")} END AS birthday,
    CASE WHEN regexp_full_match(age_text, '-?\d+') THEN try_cast(age_text AS INT) END AS age,
    description,
    CASE WHEN regexp_full_match(amount_text, '-?\d{{1,20}}(\.\d{{1,18}})?')
        THEN try_cast(amount_text AS DECIMAL(38, 18)) END AS amount,
    (birthday_text IS NOT NULL AND birthday IS NULL)::INT
        + (age_text IS NOT NULL AND age IS NULL)::INT
        + (amount_text IS NOT NULL AND amount IS NULL)::INT AS bad_cells
FROM texts
"""

CELLS_SOURCE_RECONCILE = f"""
SELECT row_key, qualifier,
    CASE WHEN stored.value IS NULL THEN 'missing' WHEN expected.value IS NULL THEN 'orphan'
        ELSE 'different' END AS status,
    expected.value AS expected_value, stored.value AS stored_value
FROM {cells(_EXPORT, "name", "uc", **_PERSON_VALUES)} AS expected
FULL JOIN (
    FROM {CURRENT_CELLS} WHERE family = 'uc' AND qualifier IN {tuple(_PERSON_VALUES)}
) AS stored USING (row_key, qualifier)
WHERE expected.value IS DISTINCT FROM stored.value
"""

DUAL_LOAD_RECONCILE = f"""
SELECT row_key AS name, qualifier AS field, earlier.value AS index_value, later.value AS cell_value
FROM {cells(_EXPORT, "name", "uc", age="age", description="description")} AS earlier
JOIN {cells(_UPDATES, "name", "uc", age="age", description="description")} AS later
    USING (row_key, qualifier)
WHERE earlier.value <> later.value
"""
