"""Boilerplate removal: drop lines that appear on too large a fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    btrim,
    col,
    collect_list,
    count,
    explode,
    forall,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from keystow.functions.names import column
from keystow.llm.expressions import WORD_PATTERN, bisect_right, null_safe_key
from keystow.llm.rows import ROW, with_pushdown_barrier, unpack_rows, pack_row
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize

_URL_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)


def extract_host(url: Column) -> Column:
    """Return the URL's lower-cased host for use as a site key, or null if it has none."""
    return nullif(lower(regexp_extract(url, _URL_HOST_PATTERN, 1)), lit(""))


def remove_boilerplate(
    pages: DataFrame,
    site: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 3,
    text_column: str = "text",
    counted: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a site's pages from all its pages.

    Lines on fewer than ``min_pages`` pages are always kept, since on a small site every line would
    exceed the ratio. Lines are split on ``\\n`` and compared by a 64-bit hash after trimming
    whitespace. Blank lines are never dropped, and retained lines keep their order and content.

    Every row is returned with its text cleaned. If ``counted`` is set, ``n_lines`` (before
    cleaning) and ``n_lines_removed`` are added, overwriting any columns with those names. Each row
    counts as a page, including duplicates and rows with null text. Null text stays null and has no
    lines. A page containing only boilerplate becomes an empty string. Pages with a null site are
    grouped as one site. Empty input returns no rows.

    Only hashes are counted, with partial aggregation per task. A site's boilerplate list has fewer
    entries than ``1 / max_ratio`` times its average lines per page. The lists are broadcast if a
    count shows they are small enough; otherwise the join salts skewed site keys.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    lines = split(column(text_column).cast("string"), "\n")
    lines_df = pages.select(
        pack_row(), null_safe_key(site).alias("site"), lines.alias("lines")
    )
    boilerplate_df = materialize(
        _find_boilerplate_hashes(lines_df, max_ratio, min_pages), "boilerplate"
    )

    def should_keep(line: Column) -> Column:
        hashes = col("hashes")
        return forall(
            array(_line_hash(line)),
            lambda value: ~get(hashes, bisect_right(hashes, value) - 1).eqNullSafe(
                value
            ),
        )

    filtered_df = join_skewed(
        lines_df, boilerplate_df, ["site"], "left", entries=size("hashes")
    ).select(
        ROW,
        array_size("lines").alias("before"),
        F.filter("lines", should_keep).alias("kept"),
    )
    column_updates = {text_column: array_join("kept", "\n")}
    if counted:
        removed_count = col("before") - array_size("kept")
        column_updates["n_lines"] = zeroifnull("before").cast("long")
        column_updates["n_lines_removed"] = zeroifnull(removed_count).cast("long")
    return unpack_rows(with_pushdown_barrier(filtered_df), column_updates)


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\v\f\r")))


def _find_boilerplate_hashes(
    lines_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each ``site`` with boilerplate and the ``hashes`` of those lines, sorted ascending."""
    hashes = transform(
        F.filter("lines", lambda line: line.rlike(WORD_PATTERN)), _line_hash
    )
    frequent_lines_df = (
        lines_df.select("site", explode(array_distinct(hashes)).alias("hash"))
        .groupBy("site", "hash")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    site_totals_df = materialize(
        lines_df.groupBy("site").agg(count("*").alias("site_pages")), "sites"
    )
    counts_df = join_skewed(
        materialize(frequent_lines_df, "lines"), site_totals_df, ["site"], entries=1
    )
    return (
        counts_df.filter(col("pages") / col("site_pages") > max_ratio)
        .groupBy("site")
        .agg(sort_array(collect_list("hash")).alias("hashes"))
    )
