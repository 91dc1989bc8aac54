"""Feature extraction for HTML text blocks: tag path, hashed words, size and position."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keystow.llm.batches import register_pickle_by_value
from keystow.llm.html_blocks import Element, Page

register_pickle_by_value(__name__)

# Tag names and class, id or role keywords that identify an element's role ("furniture" is boilerplate).
ROLE_WORDS = {
    "furniture": (
        "ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner "
        "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toolbar topbar "
        "aside side sidebar widget widgets complementary rail "
        "foot footer contentinfo copyright legal "
        "cookie cookies consent gdpr notice alert popup modal overlay dialog "
        "form button label newsletter subscribe signup login search "
        "share sharing social related recommended trending popular tags byline meta "
        "comment comments commentlist reply replies respond responses discussion feedback"
    ).split(),
    "heading": "header masthead".split(),
    "content": "article main content post entry story".split(),
}
_PATH_TAGS = (
    "a article aside b blockquote dd div dt figure footer form h1 h2 h3 h4 header li main nav p "
    "pre section small span td th time"
).split()
PATH_BITS = {name: 1 << index for index, name in enumerate([*_PATH_TAGS, *ROLE_WORDS])}
WORD_BUCKETS = 64
# The block length feature is capped at this many characters.
MAX_BLOCK_CHARS = 2000

_TAG_BITS = {tag: PATH_BITS[tag] for tag in _PATH_TAGS}
_ROLE_BITS = {
    word: PATH_BITS[role] for role, words in ROLE_WORDS.items() for word in words
}
# Skip modifiers such as has-sidebar, tag-social and comments-open, which do not indicate a role.
_NAME_WORD = re.compile(
    r"(?<!\S)(?:has|no|with|tag|category)[-_]\S*"
    r"|(?<!\S)\S*[-_](?:open|closed|enabled|disabled)(?!\S)"
    r"|([A-Z]?[a-z]+|[A-Z]+)"
)
_BODY_NAME = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
_TITLE_WORD = re.compile(r"[^\W_]+")
_MAX_TITLE_LENGTH = 200
_NUM_NUMERIC_FEATURES = 19


class Outline:
    """A parsed page with subtree statistics and ``paths``, bitmasks of own and inherited tags and roles."""

    def __init__(self, source: str):
        page = Page(source)
        self.elements = page.elements
        self.blocks = page.blocks
        self._sum_upwards()
        self._inherit_downwards()

    def _sum_upwards(self) -> None:
        count = len(self.elements)
        self._chars, self._link_chars, self._leaves = (
            [0] * count,
            [0.0] * count,
            [0] * count,
        )
        self._tags_below = [_TAG_BITS.get(element.tag, 0) for element in self.elements]
        self._last_below = list(range(count))
        for text, element_index, link_density in self.blocks:
            self._chars[element_index] += len(text)
            self._link_chars[element_index] += len(text) * link_density
            self._leaves[element_index] += 1
        for index in range(count - 1, 0, -1):
            parent = self.elements[index].parent
            for totals in (self._chars, self._link_chars, self._leaves):
                totals[parent] += totals[index]
            self._tags_below[parent] |= self._tags_below[index]
            self._last_below[parent] = max(
                self._last_below[parent], self._last_below[index]
            )

    def _inherit_downwards(self) -> None:
        """Compute each element's path, depth and container (nearest multi-block ancestor or self)."""
        self.paths, self._containers, self._depths = [0], [0], [0]
        for index, element in enumerate(self.elements[1:], 1):
            bits = _TAG_BITS.get(element.tag, 0) | self._roles(element)
            if bits & PATH_BITS["furniture"] and self._wraps_the_article(index):
                bits &= ~(PATH_BITS["furniture"] | PATH_BITS["form"])
            self.paths.append(self.paths[element.parent] | bits)
            is_container = self._leaves[index] > 1
            self._containers.append(
                index if is_container else self._containers[element.parent]
            )
            is_branch = (
                is_container and self._leaves[index] < self._leaves[element.parent]
            )
            self._depths.append(self._depths[element.parent] + is_branch)

    def _roles(self, element: Element) -> int:
        """Infer role bits from the tag and attributes, ignoring syntax highlighting names in ``pre``."""
        bits = _ROLE_BITS.get(element.tag, 0)
        parent_path = self.paths[element.parent]
        if parent_path & PATH_BITS["pre"] or not (element.names or element.id):
            return bits
        id_bits = _role_bits_from_names(element.id)
        if (
            id_bits
            and parent_path & PATH_BITS["content"]
            and self._is_bookmark(element.id)
        ):
            id_bits = 0
        return bits | id_bits | _role_bits_from_names(element.names)

    def _is_bookmark(self, element_id: str) -> bool:
        """Return whether an id is a heading slug (legal-status) rather than a role (reader-comments)."""
        words = _title_words(element_id)
        return words[-1] not in _ROLE_BITS and words in self._titles

    @cached_property
    def _titles(self) -> set[tuple[str, ...]]:
        return {
            _title_words(text)
            for text, _, _ in self.blocks
            if len(text) <= _MAX_TITLE_LENGTH
        }

    def _wraps_the_article(self, index: int) -> bool:
        """Return whether apparent boilerplate, such as a form, contains the article or its headline."""
        element = self.elements[index]
        subtree_tags = self._tags_below[index]
        if subtree_tags & PATH_BITS["main"]:
            return True
        if 2 * self._chars[index] > self._chars[0]:
            is_page_form = element.tag == "form" and subtree_tags & PATH_BITS["article"]
            return bool(
                subtree_tags & PATH_BITS["h1"]
                or is_page_form
                or _BODY_NAME.search(element.names)
            )
        in_article = self.paths[element.parent] & (
            PATH_BITS["main"] | PATH_BITS["article"]
        )
        return bool(
            in_article and subtree_tags & PATH_BITS["h1"] and self._leaves[index] == 1
        )

    def measures(self) -> Iterator[tuple[float, ...]]:
        """Yield each block's size and position relative to the headline and the container with most text."""
        containers = [self._containers[block.holder] for block in self.blocks]
        content_chars: Counter[int] = Counter()
        headlines = []
        for block_index, (text, element_index, link_density) in enumerate(self.blocks):
            path = self.paths[element_index]
            if not path & PATH_BITS["furniture"]:
                content_chars[containers[block_index]] += len(text) * (1 - link_density)
                if path & PATH_BITS["h1"]:
                    in_site_header = (
                        path & PATH_BITS["heading"] and not path & PATH_BITS["content"]
                    )
                    headlines.append((bool(in_site_header), link_density, block_index))
        total_chars = content_chars.total() + 1
        main_container = max(content_chars, key=content_chars.get, default=0)
        headline_index = min(headlines)[-1] if headlines else None
        headline_container = (
            None if headline_index is None else containers[headline_index]
        )
        headline_path = (
            0
            if headline_index is None
            else self.paths[self.blocks[headline_index].holder]
        )
        padded_containers = [None, *containers, None]
        first_blocks = dict(zip(reversed(containers), reversed(self.blocks)))
        for block_index, (block, container) in enumerate(zip(self.blocks, containers)):
            yield (
                _length_feature(block.text),
                block.link_share,
                block.text[-1] in ".!?。",
                "©" in block.text,
                content_chars[container] / total_chars,
                self._chars[container] / self._chars[0],
                self._link_chars[container] / self._chars[container],
                min(math.log(self._leaves[container]) / 3, 1),
                _length_feature(first_blocks[container].text),
                container == main_container,
                main_container <= container <= self._last_below[main_container],
                math.tanh((self._depths[container] - self._depths[main_container]) / 2),
                math.tanh(self._depths[container] / 3),
                container == headline_container,
                headline_container is not None
                and headline_container
                <= container
                <= self._last_below[headline_container],
                (
                    0
                    if headline_index is None
                    else 1 if block_index >= headline_index else -1
                ),
                bool(headline_path & ~self.paths[block.holder] & PATH_BITS["article"]),
                container == padded_containers[block_index],
                container == padded_containers[block_index + 2],
            )


def _length_feature(text: str) -> float:
    return math.log(min(len(text), MAX_BLOCK_CHARS)) / 5


def _role_bits_from_names(names: str) -> int:
    bits = 0
    for word in _NAME_WORD.findall(names):
        bits |= _ROLE_BITS.get(word.lower(), 0)
    return bits


def _title_words(text: str) -> tuple[str, ...]:
    return tuple(_TITLE_WORD.findall(text.lower()))


def structure_features(pages: Sequence[Outline]) -> np.ndarray:
    """Return one row per block with its path bits, own tag bits and numeric features."""
    masks = [
        (page.paths[block.holder], _TAG_BITS.get(page.elements[block.holder].tag, 0))
        for page in pages
        for block in page.blocks
    ]
    bits = np.array(masks, np.int64).reshape(-1, 2, 1) >> np.arange(len(PATH_BITS)) & 1
    numeric_features = np.array(
        [row for page in pages for row in page.measures()], np.float32
    )
    feature_groups = [
        bits.reshape(-1, 2 * len(PATH_BITS)),
        numeric_features.reshape(-1, _NUM_NUMERIC_FEATURES),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def hashed_word_features(texts: pa.StringArray) -> np.ndarray:
    """Return one row per text with the fraction of its lowercased words in each hash bucket."""
    word_lists = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, words.dictionary.cast(pa.binary()).to_pylist()), np.int64
    )
    buckets = hashes[words.indices.to_numpy()] % WORD_BUCKETS
    flat_indices = (
        pc.list_parent_indices(word_lists).to_numpy() * WORD_BUCKETS + buckets
    )
    counts = np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return (counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(
        np.float32
    )
