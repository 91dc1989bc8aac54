"""Check that term grouping is exact and its memory usage does not grow with document count."""

import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import array_max, expr

from keystow.operators import analysis, term_batches
from tests.support import collect_sorted_rows


def test_arrow_batch_size_is_bounded_for_long_documents(spark, monkeypatch):
    gather_positions = term_batches.gather_positions

    def gather_with_size_limit(batches):
        for batch in batches:
            if len(batch.columns[-1].flatten()) > 600_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from gather_positions([batch])

    monkeypatch.setattr(analysis, "gather_positions", gather_with_size_limit)
    terms = expr("flatten(array_repeat(array('a', string(id)), 2500))")
    positions_df = analysis.term_positions(spark.range(0, 300, 1, 1), "id", terms)
    assert collect_sorted_rows(
        positions_df.select("id", "term", "term_count", array_max("positions"))
    ) == [
        row
        for doc in range(300)
        for row in [(doc, str(doc), 2500, 4999), (doc, "a", 2500, 4998)]
    ]


@pytest.mark.parametrize(
    "step",
    [term_batches.gather_positions, term_batches.invert, term_batches.count_terms],
)
def test_peak_memory_does_not_scale_with_batch_size(step):
    def measure_peak_memory(num_documents):
        terms = pa.repeat(pa.scalar(list("abcde") * 1000), num_documents)
        batch = pa.record_batch(
            [pa.array(range(num_documents)), terms], ["doc", "terms"]
        )
        tracemalloc.start()
        try:
            assert sum(map(len, step(iter([batch]))))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    measure_peak_memory(1)  # Warm up, since the first call also imports modules.
    assert measure_peak_memory(800) < 1.5 * measure_peak_memory(200)


def test_batch_slicing_preserves_all_postings(monkeypatch):
    monkeypatch.setattr(term_batches, "OCCURRENCES_PER_STEP", 3)
    doc_terms = [
        None,
        list("abaab"),
        [],
        list("cccc"),
        list("ab"),
        None,
        list("b"),
        list("ca"),
    ]
    batch = pa.record_batch(
        [pa.array(range(len(doc_terms))), pa.array(doc_terms)], ["doc", "terms"]
    )
    counts = Counter(
        (doc, term) for doc, terms in enumerate(doc_terms) for term in terms or ()
    )
    expected = sorted((*posting, count) for posting, count in counts.items())

    posting_runs = collect_sorted_rows(
        pa.Table.from_batches(term_batches.invert(iter([batch])))
    )
    assert (
        sorted((doc, term, n) for term, *run in posting_runs for doc, n in zip(*run))
        == expected
    )
    totals = pa.Table.from_batches(term_batches.count_terms(iter([batch])))
    assert collect_sorted_rows(totals, "doc", "term", "total_count") == expected
    positions = pa.Table.from_batches(term_batches.gather_positions(iter([batch])))
    assert collect_sorted_rows(positions) == [
        (
            doc,
            term,
            [
                position
                for position, token in enumerate(doc_terms[doc])
                if token == term
            ],
        )
        for doc, term, _ in expected
    ]
