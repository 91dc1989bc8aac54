"""DuckDB SQL for the expected results of the search and facet jobs."""

from keystow.plans import sql_parts as parts
from keystow.plans.sql_parts import DESCRIPTIONS, QUERIES

_SEARCH_TERMS = parts.word_terms(
    "(SELECT search_id, phrase AS text FROM saved_searches)"
)
_SEARCHES = parts.deduplicate("search_log", "log_id")

SEARCH_RANKED = f"""
WITH postings AS (
    SELECT doc, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc) AS dl,
        count(*) OVER (PARTITION BY term) AS df
    FROM {parts.word_terms(DESCRIPTIONS)} GROUP BY doc, term
), corpus AS (
    SELECT count(DISTINCT doc) AS n, sum(tf) / count(DISTINCT doc) AS avgdl FROM postings
), scores AS (
    SELECT search_id, doc AS record_id, sum(
        ln(1 + ((SELECT n FROM corpus) - df + 0.5) / (df + 0.5)) * 2.2 * tf
        / (tf + 1.2 * (0.25 + 0.75 * dl / (SELECT avgdl FROM corpus)))) AS score
    FROM (SELECT DISTINCT search_id, term FROM {_SEARCH_TERMS}) JOIN postings USING (term)
    GROUP BY search_id, doc
)
SELECT search_id, record_id,
    (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, record_id))::INT
        AS hit_rank,
    score
FROM scores QUALIFY hit_rank <= 10
"""


def _phrase_matches_sql(texts: str, id_column: str) -> str:
    return f"""
        WITH wanted AS (
            SELECT *, count(*) OVER (PARTITION BY search_id) AS size FROM {_SEARCH_TERMS})
        SELECT search_id, doc AS {id_column}, count(*) AS match_count, min(origin) AS first_position
        FROM (
            SELECT search_id, doc, present.position - wanted.position AS origin
            FROM {parts.word_terms(texts)} AS present JOIN wanted USING (term)
            GROUP BY search_id, doc, origin, size HAVING count(*) = size)
        GROUP BY search_id, doc
    """


SEARCH_PHRASE = _phrase_matches_sql(DESCRIPTIONS, "record_id")

_LATEST_DESCRIPTIONS = """(
    SELECT name AS doc, arg_max_null(description, (batch_no IS NOT NULL, record_id)) AS text
    FROM (FROM people UNION ALL BY NAME FROM people_updates) WHERE name <> '' GROUP BY name
)"""

SEARCH_STORED_INDEX = _phrase_matches_sql(_LATEST_DESCRIPTIONS, "doc_id")

_PHRASES = "(SELECT DISTINCT phrase AS word FROM saved_searches WHERE phrase <> '')"

SEARCH_SUBSTRING = f"""
SELECT search_id, doc AS record_id, count(*) AS match_count, min(position) AS first_position
FROM {parts.dictionary_terms(DESCRIPTIONS, _PHRASES)} JOIN saved_searches ON phrase = term
GROUP BY search_id, doc
"""

POSTING_LISTS = f"""
SELECT term, block_no, list(doc ORDER BY doc) AS log_ids,
    list(occurrences ORDER BY doc) AS term_counts
FROM (
    SELECT term, doc, count(*)::INT AS occurrences,
        ((row_number() OVER (PARTITION BY term ORDER BY doc) - 1) // 128)::INT AS block_no
    FROM {parts.word_terms(QUERIES)} GROUP BY term, doc)
GROUP BY term, block_no
"""

PROPERTY_FACETS = f"""
SELECT province, property, value, count(DISTINCT log_id) AS doc_count,
    count(DISTINCT nullif(uid, '')) AS user_count,
    (row_number() OVER (PARTITION BY province, property ORDER BY doc_count DESC, value))::INT
        AS facet_rank
FROM (
    SELECT log_id, uid, province, entry.key AS property, unnest(entry.value) AS value
    FROM (SELECT log_id, uid, province, unnest(map_entries(properties)) AS entry FROM search_log))
WHERE value IS NOT NULL GROUP BY province, property, value QUALIFY facet_rank <= 10
"""

DATE_HISTOGRAM = f"""
SELECT ({parts.parse_date("sttime")})::DATE AS search_day, intent, count(*) AS doc_count,
    count(DISTINCT nullif(uid, '')) AS user_count
FROM {_SEARCHES}
LEFT JOIN (SELECT log_id, unnest(list_distinct(intension)) AS intent FROM {_SEARCHES})
    USING (log_id)
GROUP BY search_day, intent
"""
