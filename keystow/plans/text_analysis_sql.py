"""DuckDB SQL for the expected results of the text analysis and dictionary jobs."""

from keystow.plans import sql_parts as parts
from keystow.plans.sql_parts import DESCRIPTIONS, DICTIONARY, QUERIES

ANALYZE_FIELDS = f"""
WITH names AS (SELECT DISTINCT record_id AS doc, name AS text FROM people_updates),
addresses AS (SELECT DISTINCT record_id AS doc, ip AS text FROM people_updates)
SELECT doc AS record_id, field, term, position FROM (
    SELECT 'name' AS field, * FROM {parts.word_terms("names")}
    UNION ALL SELECT 'name.keyword', doc, text, 0 FROM names WHERE text IS NOT NULL
    UNION ALL SELECT 'name.ngram', * FROM {parts.ngram_terms("names")}
    UNION ALL SELECT 'ip', * FROM {parts.word_terms("addresses")}
    UNION ALL SELECT 'ip.keyword', doc, text, 0 FROM addresses WHERE text IS NOT NULL)
"""

TERMS_KEYWORD = """
SELECT DISTINCT log_id, query AS term, 0 AS position FROM search_log WHERE query IS NOT NULL
"""

TERMS_WORDS = f"""
SELECT doc_id, term, count(*) AS term_count, list(position ORDER BY position) AS positions
FROM {parts.word_terms("documents")} GROUP BY doc_id, term
"""

TERMS_NGRAM = f"""
SELECT doc AS record_id, term, count(*) AS term_count,
    list(position ORDER BY position) AS positions
FROM {parts.ngram_terms(DESCRIPTIONS)} GROUP BY doc, term
"""

TERMS_DICTIONARY_ALL = f"""
SELECT doc AS log_id, term, position FROM {parts.dictionary_terms(QUERIES)}
"""


def _term_sequences_sql(texts: str, dictionary: str = DICTIONARY) -> str:
    """Build SQL that returns every text with ordered lists of its longest matches and offsets."""
    return f"""(
        SELECT doc, text,
            coalesce(list(term ORDER BY position) FILTER (term IS NOT NULL), []) AS terms,
            coalesce(list(position ORDER BY position) FILTER (term IS NOT NULL), []) AS positions
        FROM {texts} LEFT JOIN {parts.longest_match_terms(texts, dictionary)} USING (doc)
        GROUP BY doc, text
    )"""


TERMS_DICTIONARY_LONGEST = f"""
SELECT doc AS log_id, terms, positions,
    (coalesce(length(text), 0) - coalesce(length(array_to_string(terms, '')), 0))::INT
        AS skipped_chars
FROM {_term_sequences_sql(QUERIES)}
"""

TERM_STATISTICS = f"""
SELECT field, term, count(*) AS doc_count, sum(occurrences)::BIGINT AS total_count,
    max(occurrences) AS max_count
FROM (
    SELECT 'query' AS field, doc, term, count(*) AS occurrences
    FROM {parts.word_terms(QUERIES)} GROUP BY doc, term
    UNION ALL SELECT 'query.keyword', doc, text, 1 FROM {QUERIES} WHERE text IS NOT NULL)
GROUP BY field, term
"""

DICTIONARY_USAGE = f"""
SELECT word, coalesce(found_count, 0) AS found_count, coalesce(doc_count, 0) AS doc_count,
    coalesce(taken_count, 0) AS taken_count
FROM {DICTIONARY}
LEFT JOIN (
    SELECT term AS word, count(*) AS found_count, count(DISTINCT doc) AS doc_count
    FROM {parts.dictionary_terms(DESCRIPTIONS)} GROUP BY term) USING (word)
LEFT JOIN (
    SELECT term AS word, count(*) AS taken_count
    FROM {parts.longest_match_terms(DESCRIPTIONS)} GROUP BY term) USING (word)
"""

_CORE_WORDS = "(SELECT DISTINCT word FROM lexicon WHERE word <> '' AND origin = 'core')"

DICTIONARY_UPDATE_IMPACT = f"""
SELECT doc AS record_id, core.terms AS old_terms, extended.terms AS new_terms
FROM {_term_sequences_sql(DESCRIPTIONS, _CORE_WORDS)} AS core
JOIN {_term_sequences_sql(DESCRIPTIONS)} AS extended USING (doc)
WHERE core.terms <> extended.terms
"""

NEW_WORD_DISCOVERY = rf"""
WITH counts AS (
    SELECT left(run, size) AS gram, count(*) AS f
    FROM (
        SELECT regexp_extract(ahead, '^\p{{Han}}*') AS run,
            unnest(generate_series(1, length(run))) AS size
        FROM {parts.offsets(DESCRIPTIONS, "5")})
    GROUP BY gram
), cuts AS (
    SELECT gram AS word, f AS word_count, unnest(range(1, length(gram))) AS cut FROM counts
    WHERE length(gram) <= 4 AND f >= 5 AND gram NOT IN {DICTIONARY}
), cohesions AS (
    SELECT word, word_count,
        min(word_count * (SELECT sum(f) FROM counts WHERE length(gram) = 1)::DOUBLE
            / (head.f * tail.f)) AS cohesion
    FROM cuts JOIN counts AS head ON head.gram = left(word, cut)
        JOIN counts AS tail ON tail.gram = substr(word, cut + 1)
    GROUP BY word, word_count
)
FROM cohesions
JOIN (SELECT substr(gram, 2) AS word, count(*) AS left_kinds FROM counts GROUP BY 1) USING (word)
JOIN (SELECT left(gram, -1) AS word, count(*) AS right_kinds FROM counts GROUP BY 1) USING (word)
WHERE cohesion >= 50 AND left_kinds >= 3 AND right_kinds >= 3
"""
