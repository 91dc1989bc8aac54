"""DuckDB SQL fragments shared by the jobs' reference queries.

The reference queries define each job's expected result, favouring simplicity over scalability.
They expect each input table to be registered as a view of the same name.
"""

from __future__ import annotations

HAS_NAME = "name <> ''"
HAS_PERSON_KEY = "name <> '' AND birthday IS NOT NULL"
PERSON_ID = "md5(name || birthday::VARCHAR)"

DICTIONARY = "(SELECT DISTINCT word FROM lexicon WHERE word <> '')"
DESCRIPTIONS = "(SELECT DISTINCT record_id AS doc, description AS text FROM people)"
QUERIES = "(SELECT DISTINCT log_id AS doc, query AS text FROM search_log)"

CURRENT_CELLS = """(
    FROM stored_cells
    QUALIFY row_number() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY written_at DESC, cell_id DESC) = 1
)"""


def deduplicate(table: str, id_column: str) -> str:
    """Build SQL that deduplicates a table by its ID column."""
    return f"(SELECT DISTINCT ON ({id_column}) * FROM {table})"


def newest(
    table: str, id_expr: str, predicate: str, order_by: str = "record_id"
) -> str:
    """Build SQL for the latest row per ID that matches ``predicate``, with the ID as ``doc_id``."""
    return f"""(
        SELECT {id_expr} AS doc_id, * FROM {table} WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY {id_expr} ORDER BY {order_by} DESC) = 1
    )"""


def format_date(timestamp: str, keep_null: bool = False) -> str:
    """Format a timestamp as a document date string. Nulls become the epoch unless ``keep_null``."""
    timestamp = (
        timestamp if keep_null else f"coalesce({timestamp}, TIMESTAMP '1970-01-01')"
    )
    return f"strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%g')"


def to_nearest_double(decimal: str) -> str:
    """Cast to DOUBLE via VARCHAR to round once; DuckDB's direct cast can be off in the last bit."""
    return f"{decimal}::VARCHAR::DOUBLE"


def normalize_person_rows(
    relation: str, *date_columns: str, keep_null: bool = False
) -> str:
    """Format the given date columns of person rows as strings and cast ``amount`` to DOUBLE."""
    date_exprs = ", ".join(
        f"{format_date(name, keep_null)} AS {name}" for name in date_columns
    )
    return f"(SELECT * REPLACE ({date_exprs}, {to_nearest_double('amount')} AS amount) FROM {relation})"


def epoch_millis(timestamp: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return f"((epoch_us({timestamp}) - microsecond({timestamp}) % 1000) // 1000)"


def parse_date(text: str) -> str:
    """Parse a date, datetime or epoch-milliseconds string to a timestamp, or null if invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,3})?)?"
    return f"""CASE
        WHEN regexp_full_match({text}, '{date_pattern}') AND NOT starts_with({text}, '0000')
            THEN try_cast({text} AS TIMESTAMP)
        WHEN regexp_full_match({text}, '-?[0-9]+') AND try_cast({text} AS BIGINT) BETWEEN
                epoch_ms(TIMESTAMP '0001-01-01') AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
            THEN epoch_ms(try_cast({text} AS BIGINT))
    END"""


def sorted_entries(map_column: str) -> str:
    """Convert a map column to a list of entries sorted by key, keeping the column name."""
    return f"list_sort(map_entries({map_column})) AS {map_column}"


def json_object(**fields: str) -> str:
    """Build SQL for a compact JSON object that omits null fields."""
    members = ", ".join(
        f"'\"{name}\":' || to_json({value})" for name, value in fields.items()
    )
    return f"'{{' || concat_ws(',', {members}) || '}}'"


def cells(relation: str, row_key: str, family: str, **values: str) -> str:
    """Build SQL that unpivots each row into one cell per given qualifier."""
    union_sql = " UNION ALL ".join(
        f"""SELECT {row_key}::VARCHAR AS row_key, '{family}' AS family, '{qualifier}' AS qualifier,
            coalesce(({value})::VARCHAR, '') AS value FROM source"""
        for qualifier, value in values.items()
    )
    return f"(WITH source AS {relation} {union_sql})"


def word_terms(texts: str) -> str:
    """Tokenize ``text`` with the default analyser into one row per ``term`` and ``position``."""
    pattern = r"\p{Han}|(?:[^\P{L}\p{Han}]|[^\P{N}\p{Han}])+"
    return f"""(
        SELECT * EXCLUDE (text, terms), unnest(terms) AS term,
            (generate_subscripts(terms, 1) - 1)::INT AS position
        FROM (SELECT *, regexp_extract_all(lower(text), '{pattern}') AS terms FROM {texts})
    )"""


def offsets(texts: str, window_size: str) -> str:
    """Build SQL for a sliding character window, with one row per ``doc`` and ``position``.

    ``ahead`` holds up to ``window_size`` characters starting at that position.
    """
    return f"""(
        SELECT doc, position, string_agg(letter, '') OVER (
            PARTITION BY doc ORDER BY position
            ROWS BETWEEN CURRENT ROW AND {window_size} - 1 FOLLOWING) AS ahead
        FROM (
            SELECT doc, unnest(letters) AS letter,
                (generate_subscripts(letters, 1) - 1)::INT AS position
            FROM (SELECT doc, regexp_extract_all(text, '(?s).') AS letters FROM {texts}))
    )"""


def ngram_terms(texts: str) -> str:
    """Select all character unigrams and bigrams as ``doc``, ``term`` and ``position``."""
    return f"""(
        SELECT doc, unnest(list_distinct([left(ahead, 1), ahead])) AS term, position
        FROM {offsets(texts, "2")}
    )"""


def dictionary_terms(texts: str, dictionary: str = DICTIONARY) -> str:
    """Select all dictionary matches as ``doc``, ``term`` and ``position``."""
    max_word_length = f"(SELECT coalesce(max(length(word)), 1) FROM {dictionary})"
    return f"""(
        SELECT doc, word AS term, position FROM {offsets(texts, max_word_length)} JOIN {dictionary}
            ON left(word, 1) = left(ahead, 1) AND starts_with(ahead, word)
    )"""


def longest_match_terms(texts: str, dictionary: str = DICTIONARY) -> str:
    """Select dictionary matches using forward maximum (leftmost-longest) matching."""
    return f"""(
        WITH RECURSIVE longest AS MATERIALIZED (
            SELECT doc, position, arg_max(term, length(term)) AS term,
                position + max(length(term)) AS stop
            FROM {dictionary_terms(texts, dictionary)} GROUP BY doc, position
        ), linked AS MATERIALIZED (
            SELECT here.*, onward.position AS next_position, max(here.stop) OVER (
                PARTITION BY here.doc ORDER BY here.position
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
            FROM longest here ASOF LEFT JOIN longest onward
                ON here.doc = onward.doc AND here.stop <= onward.position
        ), taken AS (
            FROM linked WHERE coalesce(covered_until, 0) <= position
            UNION
            SELECT linked.* FROM taken JOIN linked
                ON linked.doc = taken.doc AND linked.position = taken.next_position
        )
        SELECT doc, term, position FROM taken
    )"""
