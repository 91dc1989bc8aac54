import hashlib
import json
from collections import Counter

import pytest

from keystow.operators import classifier, tagger
from keystow.plans import searches
from tests.support import collect_sorted_rows, read_table_rows


def test_classifier_predicts_from_features_and_falls_back_to_majority_label(spark):
    examples = [(f"{car} 价格", "price") for car in "abcd"]
    examples += [(f"{car} 照片", "photo") for car in "abc"]
    examples += [("a 价格", "price"), ("a 价格", "photo"), (None, "lost"), ("e", None)]
    model = classifier.train(
        spark.createDataFrame(examples, "text string, label string")
    )
    texts_df = spark.createDataFrame(
        [("z照片",), ("z照片",), ("!",), ("A价格",), (None,)], "text string"
    )
    predictions = collect_sorted_rows(classifier.predict(texts_df, model))
    photo_row = ("z照片", "photo")
    assert predictions == [
        ("!", "price"),
        ("A价格", "price"),
        photo_row,
        photo_row,
        (None, None),
    ]


def test_intents_are_predicted_for_every_search(spark, data_dir, tmp_path):
    rows = searches.intent_classifier(spark, str(data_dir), str(tmp_path)).collect()
    logs_by_id = {
        row["log_id"]: row
        for row in read_table_rows(data_dir, "search_log")
        if row["query"]
    }
    assert sorted(row.log_id for row in rows) == sorted(logs_by_id)

    predictions_by_query = {}
    for row in rows:
        query = logs_by_id[row.log_id]["query"]
        intents = logs_by_id[row.log_id]["intension"]
        split = (
            "test" if hashlib.md5(query.encode()).hexdigest()[0] in "012" else "train"
        )
        assert row.label == (intents[0] if intents else None)
        assert row.split == ("unlabelled" if row.label is None else split)
        assert predictions_by_query.setdefault(query, row.predicted) == row.predicted

    label_counts = Counter(row.label for row in rows if row.split == "train")
    assert set(predictions_by_query.values()) <= set(label_counts)
    if label_counts.total() >= 1000:
        test_rows = [row for row in rows if row.split == "test"]
        accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
        baseline = sum(
            row.label == label_counts.most_common(1)[0][0] for row in test_rows
        ) / len(test_rows)
        assert accuracy >= baseline + 0.2
        (report_path,) = tmp_path.glob("*/_report.json")
        assert json.loads(report_path.read_text()) == {"test_accuracy": accuracy}


def test_tagger_is_case_insensitive_and_ignores_spurious_training_tags(spark):
    rows = [("Kelo价格", {"brand": ["Kelo", "", None], "size": ["2.0"], "none": None})]
    rows += [(f"{year}价格", {"year": [str(year)]}) for year in (2020, 2021)]
    rows += [("2021价格", {"year": ["2021"], "stray": ["价格"]})]
    examples_df = spark.createDataFrame(
        rows, "text string, properties map<string,array<string>>"
    )
    model = tagger.train(
        examples_df.select("text", tagger.extract_tags("properties").alias("tags"))
    )
    texts_df = spark.createDataFrame(
        [("2021KELO 2.0 价格 kelo",), ("价格",), (None,)], "text string"
    )
    predicted = [
        tags for _, tags in collect_sorted_rows(tagger.predict(texts_df, model))
    ]
    assert predicted == [[("brand", "Kelo"), ("year", "2021")], [], []]


@pytest.mark.job("property_tagger")
def test_properties_are_recognised_in_held_out_queries(result, data_dir):
    def to_pairs(tags):
        return [(tag["key"], tag["value"]) for tag in tags]

    rows = result.to_pylist()
    logs_by_id = {
        row["log_id"]: row
        for row in read_table_rows(data_dir, "search_log")
        if row["query"]
    }
    assert sorted(row["log_id"] for row in rows) == sorted(logs_by_id)
    train_rows = [row for row in rows if row["split"] == "train"]
    train_keys = {key for row in train_rows for key, _ in to_pairs(row["tags"])}

    predictions_by_query, counts = {}, Counter()
    for row in rows:
        query, properties = (
            logs_by_id[row["log_id"]][name] for name in ("query", "properties")
        )
        tags = {
            (key, value)
            for key, values in properties or ()
            for value in values or ()
            if value
        }
        split = (
            "test" if hashlib.md5(query.encode()).hexdigest()[0] in "012" else "train"
        )
        assert (to_pairs(row["tags"]), row["split"]) == (
            sorted(tags),
            split if tags else "untagged",
        )
        predicted = to_pairs(row["predicted"])
        assert (
            predictions_by_query.setdefault(query, predicted)
            == predicted
            == sorted(set(predicted))
        )
        assert all(
            key in train_keys and value.lower() in query.lower()
            for key, value in predicted
        )
        if row["split"] == "test":
            counts.update(
                right=len(tags & {*predicted}), given=len(predicted), true=len(tags)
            )
    if len({logs_by_id[row["log_id"]]["query"] for row in train_rows}) >= 1000:
        assert counts["right"] >= max(0.9 * counts["given"], 0.8 * counts["true"])
