"""DuckDB reference queries for the exact audit jobs."""

from keystow.plans.index_loads_sql import EXPORT_BY_PERSON, UPDATES_BY_PERSON
from keystow.plans.sql_parts import HAS_PERSON_KEY, PERSON_ID

ID_COMPOSITE_SAFE = """
SELECT l_partkey, l_suppkey, md5(concat(l_partkey, l_suppkey)) AS doc_id,
    md5(concat(length(l_partkey::VARCHAR), ':', l_partkey,
        length(l_suppkey::VARCHAR), ':', l_suppkey)) AS safe_id,
    count(*) AS row_count
FROM lineitem WHERE l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY l_partkey, l_suppkey
"""

ID_COLLISION_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{first_col},{second_col}' AS key_columns, md5(key_text) AS doc_id, key_text,
        count(*) AS pair_count, list({{'k1': k1, 'k2': k2}} ORDER BY k1) AS pairs,
        sum(copies)::BIGINT AS row_count
    FROM (
        SELECT {first_col} AS k1, {second_col} AS k2, concat({first_col}, {second_col}) AS key_text,
            count(*) AS copies
        FROM lineitem WHERE {first_col} IS NOT NULL AND {second_col} IS NOT NULL GROUP BY ALL)
    GROUP BY key_text HAVING count(*) > 1
    """
    for first_col, second_col in (
        ("l_partkey", "l_suppkey"),
        ("l_orderkey", "l_partkey"),
    )
)

KEY_CONFLICT_REPORT = f"""
SELECT {PERSON_ID} AS doc_id, count(DISTINCT record_id) AS record_count,
    count(DISTINCT (age, amount, description)) AS variant_count, max(record_id) AS kept_record_id,
    if(count(DISTINCT [age]) > 1, ['age'], [])
        || if(count(DISTINCT [amount]) > 1, ['amount'], [])
        || if(count(DISTINCT [description]) > 1, ['description'], []) AS conflict_fields
FROM people WHERE {HAS_PERSON_KEY} GROUP BY doc_id HAVING variant_count > 1
"""

KEY_CANDIDATE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{key}' AS candidate,
        ((SELECT count(DISTINCT log_id) FROM search_log) - coalesce(sum(size), 0))::BIGINT
            AS rejected_records,
        count(*) AS key_count, count(*) FILTER (size > 1) AS shared_keys,
        coalesce(max(size), 0) AS largest_group, coalesce(sum(size - 1), 0)::BIGINT AS lost_records
    FROM (
        SELECT count(DISTINCT log_id) AS size FROM search_log
        WHERE {" AND ".join(f"{name}::VARCHAR <> ''" for name in key.split(","))} GROUP BY {key})
    """ for key in ("log_id", "uid", "uid,sttime", "uid,sttime,query"))

LINKED_IDENTITIES = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT {PERSON_ID} AS doc_id, 'ip ' || nullif(ip, '') AS address
    FROM people_updates WHERE {HAS_PERSON_KEY}
), edges AS (
    SELECT doc_id AS here, address AS there FROM uses UNION SELECT address, doc_id FROM uses
), reached AS (
    SELECT doc_id, doc_id AS node FROM uses
    UNION SELECT doc_id, there FROM reached JOIN edges ON node = here
)
SELECT doc_id, min(node) AS group_id, count(*) AS group_size
FROM reached WHERE NOT starts_with(node, 'ip ') GROUP BY doc_id
"""

LOAD_DRY_RUN = f"""
WITH keys AS (
    SELECT DISTINCT batch_no, name, birthday
    FROM (FROM people UNION ALL BY NAME FROM people_updates) WHERE {HAS_PERSON_KEY}
), deliveries AS (
    SELECT batch_no, count(*) AS input_rows,
        count(*) - count(*) FILTER ({HAS_PERSON_KEY}) AS rejected_rows,
        (SELECT count(*) FROM keys WHERE keys.batch_no = updates.batch_no) AS ids,
        (SELECT count(DISTINCT (name, birthday)) FROM keys
            WHERE keys.batch_no IS NULL OR keys.batch_no < updates.batch_no) AS docs_before,
        (SELECT count(DISTINCT (name, birthday)) FROM keys
            WHERE keys.batch_no IS NULL OR keys.batch_no <= updates.batch_no) AS docs_after
    FROM people_updates AS updates GROUP BY batch_no
)
SELECT batch_no, input_rows, rejected_rows, ids - (docs_after - docs_before) AS existing_ids,
    docs_after - docs_before AS new_ids, input_rows - rejected_rows - ids AS collapsed_rows,
    docs_after
FROM deliveries
"""

INDEX_CHANGE_FEED = f"""
SELECT doc_id,
    CASE WHEN old_record_id IS NULL THEN 'insert' WHEN differing <> [] THEN 'update'
        ELSE 'unchanged' END AS change_type,
    old_record_id, new_record_id, if(old_record_id IS NULL, [], differing) AS changed_fields
FROM (
    SELECT doc_id, stored.record_id AS old_record_id, incoming.record_id AS new_record_id,
        if(stored.age IS DISTINCT FROM incoming.age, ['age'], [])
            || if(stored.amount IS DISTINCT FROM incoming.amount, ['amount'], [])
            || if(stored.description IS DISTINCT FROM incoming.description, ['description'], [])
            AS differing
    FROM {UPDATES_BY_PERSON} AS incoming LEFT JOIN {EXPORT_BY_PERSON} AS stored USING (doc_id))
"""


def _field_coverage_sql(
    table: str, id_col: str, fields_by_type: dict[str, list[str]], lists: str = ""
) -> str:
    """Build a query that counts the documents in which each field is populated."""

    def build_populated_condition(field: str, field_type: str) -> str:
        if field_type == "date":
            return "true"
        return f"list_count({field}) > 0" if field == lists else f"{field} IS NOT NULL"

    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS index_name, '{field}' AS field, '{field_type}' AS field_type,
            count(DISTINCT {id_col}) FILTER ({build_populated_condition(field, field_type)}) AS doc_count FROM {table}
        """
        for field_type, field_names in fields_by_type.items()
        for field in field_names
    )


def _map_coverage_sql(
    table: str, id_col: str, field: str, populated_condition: str
) -> str:
    return f"""
        SELECT '{table}', '{field}.' || key, 'text', count(DISTINCT {id_col}) FILTER ({populated_condition})
        FROM (SELECT {id_col}, unnest(map_entries({field}), max_depth := 2) FROM {table})
        GROUP BY key
    """


_UPDATE_FIELDS = {
    "long": ["record_id", "batch_no", "age"],
    "date": ["updated_at", "birthday"],
    "double": ["amount"],
    "text": ["name", "description", "ip", "joined__date", "seen__date"],
}
_SEARCH_FIELDS = {
    "long": ["log_id"],
    "date": ["received_at"],
    "text": ["query", "uid", "country", "province", "city", "sttime", "intension"],
}
_NESTED_FIELDS = {
    "long": ["change_id", "batch_no", "id"],
    "text": ["str", "lst", "strct.a", "strct.b", "part_key"],
}

INDEX_FIELD_MAPPING = " UNION ALL ".join(
    [
        _field_coverage_sql("people_updates", "record_id", _UPDATE_FIELDS),
        _field_coverage_sql("search_log", "log_id", _SEARCH_FIELDS, lists="intension"),
        _map_coverage_sql(
            "search_log", "log_id", "properties", "list_count(value) > 0"
        ),
        _field_coverage_sql("nested_records", "change_id", _NESTED_FIELDS, lists="lst"),
        _map_coverage_sql("nested_records", "change_id", "mp", "value IS NOT NULL"),
    ]
)


def _date_loss_sql(column: str) -> str:
    return f"""
        SELECT record_id, '{column}' AS column_name,
            CASE WHEN {column} IS NULL THEN 'null_date' WHEN epoch_us({column}) = 0 THEN 'real_epoch'
                WHEN epoch_us({column}) % 1000 <> 0 THEN 'sub_millisecond' END AS reason
        FROM people_updates
    """


NORMALIZATION_LOSS_AUDIT = f"""
FROM (
    {_date_loss_sql("updated_at")} UNION {_date_loss_sql("birthday")}
    UNION SELECT record_id, 'amount', 'long_decimal' FROM people_updates
    WHERE regexp_matches(replace(amount::VARCHAR, '.', ''), '[1-9][0-9]{{14,}}[1-9]')
) WHERE reason IS NOT NULL
"""
