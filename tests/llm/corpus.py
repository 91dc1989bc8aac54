"""Small test corpora. All texts, pages and vectors are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Column names the operators use internally, added to the inputs to test for collisions.
CLASHING_NAMES = (
    "id row row_key key size node group count site lines words shard slot turn pos kept n_words "
    "score target taken component_id fingerprint ids vector rank _range text n_chars"
).split()

_SYLLABLES = {
    "aa": "ka ki ku ma mi na no ra ri sa shi ta to".split(),
    "bb": "sch ung keit ein ver ge lich ach ü ß st".split(),
    "cc": "ство при го да ли ни ко ра ще ю".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    syllables = _SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def awkward_documents() -> list[tuple]:
    """Return edge cases: nulls, empty, long and junk texts, and duplicate texts, rows and IDs."""
    rng = random.Random(1)
    rows = []
    for doc_id in range(90):
        language = rng.choice(list(_SYLLABLES))
        lines = [
            generate_text(rng, rng.randint(20, 60), language) + "." for _ in range(3)
        ]
        lines += ["Made-up footer of this site."] * (doc_id % 2)
        rows.append((doc_id, "\n".join(lines), language, f"site{min(doc_id % 6, 3)}"))
    long_text = "\n".join(generate_text(rng, 100) for _ in range(400))
    edge_cases = [
        *(
            None,
            None,
            "",
            " \t\r\n\v\f",
            "\n\n",
            "one",
            "two words",
            "12 34 ... !",
            "\u0301",
        ),
        *(
            long_text,
            long_text + " more",
            long_text.upper(),
            "z" * 20_000,
            "la " * 5_000,
        ),
        "İSTANBUL \u212a ÄÖÜ äöü\xa0x\u2003y\x1cz\x85 😀 漢字 \0 <|endoftext|> it's  THEY'LL",
        "a\r\nb\r\na\r\n \n \na",
        " ".join(word + "###" for word in generate_text(rng, 80).split()),
        "Under the GNU General\nPublic LICENSE; cc-by, CC_BY cc cc by. Mit licenseé MIT License",
        "All rights reserved.\n" + generate_text(rng, 70),
    ]
    rows += [
        (n, text, None, f"odd{n}" if n % 4 else "é")
        for n, text in enumerate(edge_cases, 100)
    ]
    rows += [rows[3]] * 2 + [
        (7, generate_text(rng, 70), "aa", None),
        (-5, rows[10][1], None, ""),
    ]
    rows += [
        (None, generate_text(rng, 70), "aa", None),
        (None, rows[12][1], None, None),
        (None,) * 4,
    ]
    rows += [(2**62, generate_text(rng, 61), "aa", "repeats")] * 7
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def awkward_embeddings() -> list[tuple]:
    """Return edge cases: chained neighbours, duplicates, mixed dimensions and invalid vectors."""
    chain = [[math.cos(0.15 * step), math.sin(0.15 * step), 0, 0] for step in range(12)]
    invalid = [
        None,
        [],
        [0, -0.0, 0, 0],
        [1, None, 0, 0],
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
    ]
    edge_cases = [
        [0, 0, 1e38, 1e38],
        [0, 0, 1e-40, 1e-40],
        [1, 0],
        [2, 0.1],
        [-1, 0],
        [3],
    ]
    rows = [
        (50 - n, vector, 1) for n, vector in enumerate(chain + invalid * 2 + edge_cases)
    ]
    rows += [
        (60, chain[0], 2),
        (61, chain[0], None),
        (62, chain[0], None),
        (None, chain[1], 1),
    ]
    return [*rows, rows[0], (None, None, None)]


def article_page(paragraphs: list[str]) -> str:
    """Build an HTML page with ``paragraphs`` as its main text, using the first as the headline."""
    body = "".join(f"<p>{text}</p>" for text in paragraphs[1:])
    return (
        "<html><head><title>Site</title><script>if (a < b) write('</p>')</script></head><body>"
        "<nav><a href='/'>Start</a> <a href='/x'>More</a></nav>"
        f"<article><h1>{paragraphs[0]}</h1>{body}</article><footer>&copy; Example</footer>"
    )


def awkward_pages() -> list[tuple]:
    """Return edge cases: nulls, pages without text, a very long page and a duplicate row."""
    rng = random.Random(2)
    articles = [
        [generate_text(rng, rng.randint(3, 40)) for _ in range(n)]
        for n in (2, 3, 5, 8, 3000)
    ]
    articles.append(
        ["Caf&eacute; &amp; 😀", "one\n  two\t&lt;b&gt; &#x41;&#66; <i>thr</i>ee"]
    )
    pages = [
        *map(article_page, articles),
        None,
        "",
        "<",
        "<!-- never closed",
        "<script>x",
    ]
    rows = [
        (n, f"https://example.org/{n}", page_html) for n, page_html in enumerate(pages)
    ]
    return [*rows, rows[0], (None, None, pages[1]), (None, None, None)]


def write_tables(output_dir: Path, empty: bool = False) -> Path:
    """Write each edge-case table, with extra columns, as two Parquet files or one empty file."""
    for name, make_rows in zip(
        SCHEMAS, (awkward_documents, awkward_embeddings, awkward_pages)
    ):
        table = pa.table([list(values) for values in zip(*make_rows())], SCHEMAS[name])
        for column_name in CLASHING_NAMES:
            if column_name not in table.column_names:
                table = table.append_column(column_name, pa.repeat("extra", len(table)))
        (path := output_dir / f"{name}.parquet").mkdir()
        parts = [table.slice(0, 0)] if empty else [table.slice(0, 9), table.slice(9)]
        for index, part in enumerate(parts):
            pq.write_table(part, path / f"part-{index}.parquet")
    return output_dir
