"""Generate small test tables of edge-case values. All names, addresses and texts are synthetic.

Only the source constraints are guaranteed: IDs are non-null, and rows sharing an ID are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAMES = [
    None,
    "",
    " ",
    "Ann",
    "ann",
    "Ann ",
    "é",
    "e\u0301",
    "甲",
    "𠅂1",
    "a/b=c",
    *["hot"] * 5,
]
TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_900),
    datetime(1995, 2, 5),
    datetime(1995, 2, 5, 0, 0, 0, 250_000),
    # In the test session's time zone, this timestamp falls in a DST gap and the next in a DST overlap.
    datetime(2024, 3, 10, 2, 30, 0, 123_456),
    datetime(2024, 11, 3, 1, 30),
    datetime(1500, 6, 1, 12),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]
AMOUNTS = [
    None,
    *map(Decimal, ["0", "1", "-0.5", "1E-18", "1000000000000000", "1234567890.123456"]),
    *map(Decimal, ["99999999999999999999.999999999999999999", "1.000000000000000001"]),
]
DATE_STRINGS = [
    *[
        None,
        "",
        "junk",
        "0",
        "-0",
        "-1",
        "+1",
        "20240307",
        "1709799300000",
        "0" * 25 + "7",
    ],
    *[
        "253402300799999",
        "253402300800000",
        "-62135596800000",
        "-62135596800001",
        "9" * 20,
    ],
    *[
        "2024-03-10",
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:00.5",
        "2024-03-10 02:30:00.123",
    ],
    *[
        "2024-03-10 02:30:00.1234",
        "2024-02-30",
        "2024-3-7",
        "2024-03-07T08:15:00",
        "0000-01-01",
    ],
    *[
        "0001-01-01",
        "1582-10-10",
        "2024-03-07 24:00:00",
        "2024-03-07 23:59:60",
        "2024-03-07\n",
    ],
    *[" 2024-03-07", "２０２４-03-07", "12\n", "1.5", "2024-03-07 08:15:00."],
]
WORDS = [
    "数据",
    "分析",
    "数据分析",
    "据分",
    "析",
    "𠅂𠅂",
    "ab",
    "abc",
    "bc",
    "a b",
    "q++",
    "aa",
    ".*",
]
TEXT_FRAGMENTS = [
    *WORDS,
    *[
        "新词",
        "新词",
        "山",
        "水",
        "火",
        "木",
        "𠅂",
        "Red",
        "RED",
        "café",
        "cafe\u0301",
        "２²",
        "Ж",
    ],
    *[
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1f",
        "\x00",
        "\x7f",
        "\u2028",
        '"',
        "\\",
        "%",
        "_",
        "🚗",
    ],
]
KEYS = ["brand", "Brand", "a.b", "", "é", "𠅂", "～"]
VALUES = [None, "", "x", "X", "y\n", "𠅂", "～", *"abcdefghijk"]
PARTITIONS = [
    *[None, "", " ", "null", "01", "1", "1.0"],
    *["a/b", "k=v", "50%", "%2F", "08:30", "甲", "*"],
]
CELL_VALUES = [
    *filter(None, DATE_STRINGS),
    *["", "2147483647", "2147483648", "-1.50", "1.", ".5", "1e3"],
]


def write_odd_tables(folder: Path, like: Path, seed: int = 1) -> Path:
    """Write each table as two Parquet files, using the schema of the same-named table in ``like``."""
    rng = random.Random(seed)
    for name, rows in _generate_edge_case_rows(rng).items():
        if name not in ("lexicon", "saved_searches", "documents"):
            rows += rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        _write(folder, like, name, rows[::2], rows[1::2])
    return folder


def write_empty_tables(folder: Path, like: Path) -> Path:
    """Write each table with its schema and no rows."""
    for name in _generate_edge_case_rows(random.Random()):
        _write(folder, like, name, [])
    return folder


def _write(folder: Path, like: Path, name: str, *row_batches: list[tuple]) -> None:
    schema = pq.read_schema(like / f"{name}.parquet").remove_metadata()
    (folder / f"{name}.parquet").mkdir()
    for file_index, rows in enumerate(row_batches):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet" / f"part {file_index}.parquet")


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    pick = rng.choice

    def make_list(make_item, max_size: int = 3):
        return (
            None
            if rng.random() < 0.15
            else [make_item() for _ in range(rng.randint(0, max_size))]
        )

    def make_text(max_fragments: int = 25):
        fragments = make_list(lambda: pick(TEXT_FRAGMENTS), max_fragments)
        return None if fragments is None else "".join(fragments)

    def make_values():
        return make_list(lambda: pick(VALUES))

    def make_map(make_value):
        entries = make_list(lambda: (pick(KEYS), make_value()))
        return None if entries is None else list(dict(entries).items())

    def make_struct(**fields):
        return None if rng.random() < 0.2 else fields

    def make_person():
        return (
            pick(NAMES),
            pick(TIMESTAMPS),
            pick([0, -1, 2**31 - 1]),
            make_text(),
            pick(AMOUNTS),
        )

    def make_person_update():
        name, birthday, age, description, amount = make_person()
        name = pick([name, name, f"new {rng.randrange(25)}"])
        ip_address = pick([None, "", "192.0.2.1", f"192.0.2.{rng.randrange(60)}"])
        details = name, birthday, pick([age, None]), description, amount, ip_address
        return (
            pick([-1, 2, 3, 10]),
            pick(TIMESTAMPS),
            *details,
            pick(DATE_STRINGS),
            pick(DATE_STRINGS),
        )

    def make_search():
        location = pick(VALUES), pick([None, "", "p"]), pick(VALUES)
        return (
            make_text(5),
            pick(NAMES),
            *location,
            pick(DATE_STRINGS),
            make_map(make_values),
            make_values(),
        )

    def make_retried_search(search):
        *scalars, properties, intents = search
        return *scalars, properties and properties[::-1], intents

    def make_cell():
        family = pick(["uc", "uc", "uc", "UC", "ext", "01", "1", "tmp", ""])
        qualifier = pick(["birthday", "age", "amount", "description", "Age", "ip", ""])
        return (
            pick(NAMES[1:]),
            family,
            qualifier,
            pick(CELL_VALUES),
            pick(TIMESTAMPS[1:]),
        )

    def make_nested_record():
        nested = (
            make_map(lambda: pick(VALUES[:4])),
            make_values(),
            make_struct(a=pick(VALUES[:3]), b=make_text(1)),
        )
        record_id = pick([None, 0, 0, 0, -1, rng.randrange(30)])
        return pick([1, 2, 10]), record_id, make_text(3), *nested, pick(PARTITIONS)

    def make_nested_list_item():
        return make_struct(
            b=pick(VALUES), nest_array2=make_list(lambda: make_struct(c=pick(VALUES)))
        )

    def add_ids(rows):
        return [(i * 7 - 20, *row) for i, row in enumerate(rows)]

    searches = [make_search() for _ in range(300)]
    searches += [make_retried_search(search) for search in searches[:30]]
    numbers = [None, 1, 2, 3, 11, 12, 23, 111, -1]
    phrases = [None, "", " ", "aa", "aa", "数 据", "red CAFÉ", "𠅂𠅂", "%"]
    phrases += [make_text(2) for _ in range(20)]
    lexicon_entries = [
        (word, pick(["core", "Core", None])) for word in [None, "", *WORDS * 2]
    ]
    return {
        "people": add_ids(make_person() for _ in range(120)),
        "people_updates": add_ids(make_person_update() for _ in range(150)),
        "search_log": add_ids((pick(TIMESTAMPS[1:]), *search) for search in searches),
        "stored_cells": add_ids(make_cell() for _ in range(300)),
        "kv_pairs": add_ids((pick(NAMES), make_text(2)) for _ in range(40)),
        "nested_records": add_ids(make_nested_record() for _ in range(80)),
        "nested_lists": add_ids(
            (pick(VALUES), make_list(make_nested_list_item)) for _ in range(30)
        ),
        "lexicon": add_ids(lexicon_entries),
        "saved_searches": add_ids((phrase,) for phrase in phrases),
        "documents": add_ids((make_text(60),) for _ in range(20)),
        "lineitem": [
            (pick(numbers[1:]), pick(numbers), pick(numbers)) for _ in range(150)
        ],
    }
