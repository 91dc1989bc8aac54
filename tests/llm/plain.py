"""Naive reference implementations that compute the operators' expected results."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import cache
from itertools import combinations

import tiktoken
import xxhash

from keystow.llm.prefix_encoder import SPLIT_PATTERN
from keystow.llm.vocabulary import read_tokens, vocabulary_path


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def license_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))


def compute_base_metrics(text: str | None) -> tuple:
    """Return word, word-character, symbol, duplicate-line and repeat counts, and a failure flag."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


@cache
def simhash(text: str | None, width: int = 3) -> int:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    shingles = [" ".join(words[start : start + width]).encode() for start in starts]
    hashes = [
        format(xxhash.xxh64(shingle, seed=42).intdigest(), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_connected_components(
    items: Sequence, has_edge: Callable
) -> list[frozenset[int]]:
    """Return each item's connected component as a set of item indices."""
    components = [frozenset([index]) for index in range(len(items))]
    for i, j in combinations(range(len(items)), 2):
        if j not in components[i] and has_edge(items[i], items[j]):
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return components


def find_near_duplicate_groups(texts: Sequence[str | None]) -> list[frozenset[int]]:
    return find_connected_components(
        [simhash(text) for text in texts], lambda a, b: (a ^ b).bit_count() <= 2
    )


def min_non_null(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)


def compute_mix_targets(
    sizes: dict, weights: dict, scale: Fraction, max_epochs: int
) -> dict:
    """Allocate the budget by weight, capping sources at ``max_epochs`` and reallocating excess."""
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        remaining_budget = scale * sum(sizes.values()) - sum(capped.values())
        budget_per_weight = remaining_budget / (sum(uncapped_weights.values()) or 1)
        targets = {
            source: budget_per_weight * weight
            for source, weight in uncapped_weights.items()
        }
        over_cap = [
            source for source in targets if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def compute_production_targets(docs: list[dict]) -> tuple[Counter, dict]:
    """Return each source's word count and its target under the production mix configuration."""
    sizes: Counter = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(split_words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    return sizes, compute_mix_targets(sizes, weights, Fraction(3, 2), 2)


def compute_shard_loads(sizes: Sequence[int], n_shards: int) -> list[int]:
    loads = [0] * n_shards
    for size in sorted(sizes, reverse=True):
        loads[loads.index(min(loads))] += size
    return loads


def extract_article_text(page_html: str | None) -> str:
    """Extract a page's main text, assuming it is exactly the content of the ``article`` element."""
    article = re.search("<article>(.*)</article>", page_html or "", re.DOTALL)
    blocks = re.split("</?(?:h1|p|br)>", article[1]) if article else []
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


@cache
def public_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    ranks = {
        token: rank for rank, token in enumerate(read_tokens(vocabulary_path(name)))
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
