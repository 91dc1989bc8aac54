"""DuckDB SQL for the expected index contents after each index load job."""

from keystow.plans import sql_parts as parts
from keystow.plans.sql_parts import (
    HAS_NAME,
    HAS_PERSON_KEY,
    PERSON_ID,
    newest,
    normalize_person_rows,
)

EXPORT_BY_PERSON = normalize_person_rows(
    newest("people", PERSON_ID, HAS_PERSON_KEY), "birthday"
)
UPDATES_BY_PERSON = normalize_person_rows(
    newest("people_updates", PERSON_ID, HAS_PERSON_KEY), "birthday", "updated_at"
)
_EXPORT_BY_NAME = normalize_person_rows(newest("people", "name", HAS_NAME), "birthday")
_UPDATES_BY_NAME = normalize_person_rows(
    newest("people_updates", "name", HAS_NAME), "birthday", "updated_at"
)


def merge_skip_sql(existing: str, incoming: str) -> str:
    """Build SQL that keeps all existing documents and adds incoming ones with a new ``doc_id``."""
    new_docs = f"FROM {incoming} WHERE doc_id NOT IN (SELECT doc_id FROM {existing})"
    return f"FROM {existing} UNION ALL BY NAME {new_docs}"


def replacing(existing: str, incoming: str) -> str:
    """Build SQL that merges on ``doc_id``, with incoming documents replacing existing ones."""
    unchanged_docs = (
        f"FROM {existing} WHERE doc_id NOT IN (SELECT doc_id FROM {incoming})"
    )
    return f"{unchanged_docs} UNION ALL BY NAME FROM {incoming}"


def upsert_by_name_sql(people: str, keep_null_dates: bool) -> str:
    """Build SQL that upserts the updates into ``people``, taking each field's last non-null value."""
    export = normalize_person_rows(people, "birthday", keep_null=keep_null_dates)
    updates = normalize_person_rows(
        "people_updates", "birthday", "updated_at", keep_null=keep_null_dates
    )
    return f"""
        SELECT name AS doc_id, arg_max(COLUMNS(* EXCLUDE (turn)), turn)
        FROM (
            SELECT *, [1, record_id] AS turn FROM {export}
            UNION ALL BY NAME SELECT *, [2, record_id] AS turn FROM {updates})
        WHERE {HAS_NAME} GROUP BY doc_id
    """


LOAD_INDEX = f"FROM {EXPORT_BY_PERSON}"

LOAD_INDEX_SKIP = merge_skip_sql(EXPORT_BY_PERSON, UPDATES_BY_PERSON)

LOAD_INDEX_REPLACE = replacing(EXPORT_BY_PERSON, UPDATES_BY_PERSON)

LOAD_INDEX_UPSERT = upsert_by_name_sql("people", keep_null_dates=False)

LOAD_INDEX_ANALYZED = f"""
WITH names AS (SELECT doc_id AS doc, name AS text FROM {_EXPORT_BY_NAME}),
descriptions AS (SELECT doc_id AS doc, description AS text FROM {_EXPORT_BY_NAME})
SELECT doc AS doc_id, field, term, position FROM (
    SELECT 'name' AS field, * FROM {parts.word_terms("names")}
    UNION ALL SELECT 'name.keyword', doc, text, 0 FROM names
    UNION ALL SELECT 'name.ngram', * FROM {parts.ngram_terms("names")}
    UNION ALL SELECT 'description', * FROM {parts.word_terms("descriptions")}
    UNION ALL SELECT 'description.keyword', doc, text, 0 FROM descriptions WHERE text IS NOT NULL
    UNION ALL SELECT 'description.ik_max_word', * FROM {parts.dictionary_terms("descriptions")}
    UNION ALL SELECT 'description.ik_smart', * FROM {parts.longest_match_terms("descriptions")})
"""

LOAD_INDEX_NESTED = f"""
SELECT * REPLACE (
    {parts.format_date("received_at")} AS received_at, {parts.sorted_entries("properties")})
FROM {newest("search_log", "uid", "uid <> ''", "log_id")}
"""

LOAD_INDEX_UPSERT_NESTED = """
WITH changes AS (
    SELECT *, [batch_no, change_id] AS turn FROM nested_records WHERE id IS NOT NULL
), map_values AS (
    SELECT id, key, arg_max(value, turn) AS value
    FROM (SELECT id, turn, unnest(map_entries(mp), max_depth := 2) FROM changes) GROUP BY id, key
), maps AS (
    SELECT id, list({'key': key, 'value': value} ORDER BY key) AS entries
    FROM map_values GROUP BY id
)
SELECT id::VARCHAR AS doc_id,
    arg_max(str, turn) AS str,
    CASE WHEN count(mp) > 0 THEN coalesce(any_value(entries), []) END AS mp,
    arg_max(lst, turn) AS lst,
    CASE WHEN count(strct) > 0
        THEN {'a': arg_max(strct.a, turn), 'b': arg_max(strct.b, turn)} END AS strct,
    arg_max(part_key, turn) AS part_key
FROM changes LEFT JOIN maps USING (id) GROUP BY id
"""

LOAD_BATCHES_RESUME = f"""
SELECT doc_id, record_id, batch_no, name, age, description,
    (count(DISTINCT [batch_no]) OVER (PARTITION BY doc_id))::INT AS load_count
FROM (
    SELECT {PERSON_ID} AS doc_id, * FROM (FROM people UNION ALL BY NAME FROM people_updates)
    WHERE {HAS_PERSON_KEY})
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY batch_no DESC NULLS LAST, record_id DESC) = 1
"""

INDEX_DATE_TEMPLATE = f"""
WITH changes AS (
    SELECT name, record_id, [0, record_id] AS turn FROM people
    UNION ALL BY NAME
    SELECT name, record_id, batch_no, [1, batch_no, record_id] AS turn,
        {parts.format_date(parts.parse_date("joined__date"), keep_null=True)} AS joined__date,
        {parts.format_date(parts.parse_date("seen__date"), keep_null=True)} AS seen__date
    FROM people_updates)
SELECT name AS doc_id, arg_max(COLUMNS(* EXCLUDE (name, turn)), turn)
FROM changes WHERE {HAS_NAME} GROUP BY doc_id
"""

TERMS_REFRESH = f"""
WITH old_texts AS (SELECT doc_id, description AS text FROM {_EXPORT_BY_NAME}),
new_texts AS (
    SELECT doc_id, description AS text FROM ({replacing(_EXPORT_BY_NAME, _UPDATES_BY_NAME)})),
old_terms AS {parts.word_terms("old_texts")},
new_terms AS {parts.word_terms("new_texts")}
SELECT *, 'remove' AS action FROM (FROM old_terms EXCEPT FROM new_terms)
UNION ALL SELECT *, 'add' FROM (FROM new_terms EXCEPT FROM old_terms)
"""

INDEX_WRITE = f"""
SELECT entry_id::VARCHAR AS doc_id, * FROM {parts.deduplicate("nested_lists", "entry_id")}
"""

_SAFE_PERSON_ID = """md5(
    length(name) || ':' || name || length(birthday::VARCHAR) || ':' || birthday::VARCHAR)"""
_UPDATES_WITH_DATES = f"""(
    SELECT * REPLACE (
        {parts.parse_date("joined__date")} AS joined__date,
        {parts.parse_date("seen__date")} AS seen__date)
    FROM {newest("people_updates", _SAFE_PERSON_ID, HAS_PERSON_KEY)}
)"""

INDEX_RECREATE = "FROM " + normalize_person_rows(
    _UPDATES_WITH_DATES,
    "birthday",
    "updated_at",
    "joined__date",
    "seen__date",
    keep_null=True,
)

INDEX_COMPACTION = f"""
SELECT *, (doc_id IN (SELECT doc_id FROM {_EXPORT_BY_NAME}))::INT + (batch_no IS NOT NULL)::INT
    AS load_count
FROM ({replacing(_EXPORT_BY_NAME, _UPDATES_BY_NAME)})
"""

INDEX_QUARANTINE = """
SELECT record_id, batch_no, name, birthday, CASE
    WHEN coalesce(name, '') = '' THEN 'missing name'
    WHEN birthday IS NULL THEN 'missing birthday' END AS reason
FROM (FROM people UNION ALL BY NAME FROM people_updates) WHERE reason IS NOT NULL
"""
