import random

import pytest

from keystow.operators.merge import distinct_rows, get_latest_per_key
from keystow.operators.upsert import VERSIONS, compute_upserted_rows
from keystow.workspace import materialize
from tests.support import collect_sorted_rows

CHANGE_SCHEMA = """k int, n long, text string, items array<int>,
    nested struct<a:int, tags:map<string,int>>, deep map<string,map<int,struct<x:int,y:int>>>"""


def generate_random_changes(seed: int) -> list[dict]:
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.4 else value

    def random_int():
        return maybe_null(rng.randrange(100))

    def random_map(keys, value_factory):
        return maybe_null(
            {key: value_factory() for key in rng.sample(keys, rng.randint(0, 2))}
        )

    def random_point():
        return maybe_null({"x": random_int(), "y": random_int()})

    return [
        {
            "k": rng.choice([0, rng.randrange(25)]),
            "n": n,
            "text": maybe_null(rng.choice(["", f"t{n}"])),
            "items": maybe_null([random_int() for _ in range(rng.randint(0, 2))]),
            "nested": maybe_null(
                {"a": random_int(), "tags": random_map(["p", "P", "p.q"], random_int)}
            ),
            "deep": random_map(["u", "v"], lambda: random_map([1, 2], random_point)),
        }
        for n in range(90)
    ]


def apply_changes_in_order(changes: list[dict]) -> dict:
    def deep_merge(old, new):
        if isinstance(old, dict) and isinstance(new, dict):
            return {key: deep_merge(old.get(key), new.get(key)) for key in {*old, *new}}
        return old if new is None else new

    rows_by_key = {}
    for change in changes:
        rows_by_key[change["k"]] = deep_merge(rows_by_key.get(change["k"]), change)
    return rows_by_key


def upsert_in_batches(spark, batches, **upsert_options) -> dict:
    target_df = None
    for batch in batches:
        upserted_df = compute_upserted_rows(
            target_df,
            spark.createDataFrame(batch, CHANGE_SCHEMA),
            "k",
            **upsert_options,
        )
        if target_df is not None:
            upserted_df = upserted_df.unionByName(
                target_df.join(upserted_df, "k", "left_anti")
            )
        target_df = materialize(upserted_df, "stored")
    return {
        row.k: row.asDict(recursive=True) for row in target_df.drop(VERSIONS).collect()
    }


def test_upsert_matches_applying_changes_sequentially(spark):
    changes = generate_random_changes(seed=1)
    batches = changes[:40][::-1], changes[40:][::-1]
    assert upsert_in_batches(spark, batches, order_by="n") == apply_changes_in_order(
        changes
    )


def test_later_batch_takes_precedence_despite_lower_order_by_values(spark):
    changes = generate_random_changes(seed=2)
    batches = changes[40:], changes[:40]
    expected = apply_changes_in_order(changes[40:] + changes[:40])
    assert upsert_in_batches(spark, batches, order_by="n") == expected


def test_versioned_upsert_is_independent_of_arrival_order(spark):
    changes = generate_random_changes(seed=3)
    shuffled = random.Random(4).sample(changes, len(changes))
    batches = shuffled[:30], shuffled[30:60], shuffled[50:]
    assert upsert_in_batches(spark, batches, version="n") == apply_changes_in_order(
        changes
    )


def test_versioned_upsert_adds_new_columns_and_respects_existing_row_version(spark):
    target_df = spark.createDataFrame(
        [(1, 99, "newest", None)], "k int, n int, a string, b string"
    )
    first_update_df = spark.createDataFrame([(1, 5, "five", "five")], target_df.schema)
    late_update_df = spark.createDataFrame(
        [(1, 4, "four", "new")], "k int, n int, b string, c string"
    )
    target_df = compute_upserted_rows(target_df, first_update_df, "k", version="n")
    target_df = compute_upserted_rows(target_df, late_update_df, "k", version="n")
    assert collect_sorted_rows(target_df.drop(VERSIONS)) == [
        (1, 99, "newest", "five", "new")
    ]


@pytest.mark.parametrize("order_by", [None, "tie"])
def test_tie_breaking_is_independent_of_partitioning(spark, order_by):
    df = spark.range(200).selectExpr(
        "id % 5 AS k", "0 AS tie", "map(id, id) AS payload"
    )
    results = [
        collect_sorted_rows(get_latest_per_key(df.repartition(n), "k", order_by))
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    assert len(results[0]) == 5


def test_distinct_rows_ignores_map_entry_order(spark):
    df = spark.sql("VALUES (map(1, 2, 3, 4)), (map(3, 4, 1, 2)), (map()), (null)")
    assert distinct_rows(df).count() == 3
