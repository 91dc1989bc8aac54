"""Parquet-backed search index that stores one document per id, its terms and field mappings."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from keystow.errors import LoadRefused
from keystow.functions.names import Names, column, parse_names, require_columns
from keystow.operators import analysis, merge, upsert
from keystow.operators.dictionary import Dictionary
from keystow.operators.documents import ID_COLUMN, reject_reserved_columns, to_documents
from keystow.operators.mappings import declared_mappings, merge_schemas
from keystow.operators.normalize import (
    date_suffix_columns,
    is_rewritten,
    parse_date_suffix_columns,
)
from keystow.operators.partitioning import (
    prevent_large_broadcast,
    estimate_scan_tasks,
    get_shuffle_partitions,
    repartition_small_scan,
)
from keystow.operators.screening import REASON_COLUMN
from keystow.session import run_concurrently
from keystow.sources.lookup import BUCKET, FILE, LOAD, KeyLookup
from keystow.sources.target import Buckets, Delivery, Load, Snapshot, Target

DOCUMENTS = "documents"
TERMS = "terms"
POSTINGS = "postings"
DICTIONARY = "dictionary"

STRATEGIES = ("replace", "skip", "upsert")

# Index names that a search server accepts.
INDEX_NAME = re.compile(r"[a-z0-9.][a-z0-9._-]*")

# Maximum number of query terms to push down as a filter. More would prune very little.
PUSHED_TERMS = 2000

# Added by compaction: the number of loads that had written the document up to that point.
_WRITES = "_writes"
_ORDER = "_exact_order"


@dataclass(frozen=True)
class IndexOptions:
    """Options for converting rows to documents and resolving id conflicts.

    Attributes:
        key: Columns that form the document id. If unset, every row is a new document. All loads
            of an index must use the same key.
        strategy: ``replace`` (the default) overwrites whole documents, ``skip`` leaves existing
            ones unchanged, and ``upsert`` merges field by field. Has no effect without a key.
        analysers: ``field:analyser`` pairs. Persisted for later loads.
        order_by: Ordering columns used to deduplicate rows with the same id.
        version: Integer column that also orders rows across loads, so a late-arriving change
            cannot overwrite a newer value. Set by the first load and applied to all later ones.
        dictionary: DataFrame with a ``word`` column for the dictionary analysers. A copy is
            stored in the index.
        safe_ids: Hash composite keys to prevent id collisions.
        keep_null_dates: Preserve null dates instead of storing the epoch.
        date_suffix: Parse ``*__date`` columns as dates, using null for unparseable values. The
            setting is persisted and also applies to fields added by later loads.
        searchable: Text fields for which postings are also stored, sorted by term, so a search
            reads only its query terms. Persisted for later loads.
    """

    key: Names = None
    strategy: str | None = None
    analysers: Names = None
    order_by: Names = None
    version: str | None = None
    dictionary: DataFrame | None = None
    safe_ids: bool = False
    keep_null_dates: bool = False
    date_suffix: bool = False
    searchable: Names = None


def resolve_strategy(strategy: str | None) -> str:
    """Return one of ``STRATEGIES``. Reject unknown names, as defaulting to replace loses data."""
    name = (strategy or "").strip()
    if name in ("", "default"):
        return "replace"
    if name not in STRATEGIES:
        raise LoadRefused(
            f"unknown strategy {strategy!r}; choose from {list(STRATEGIES)}"
        )
    return name


class SearchIndex(Target):
    """A search index stored at ``<root>/<name>``, with the name lowercased."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.name = name.lower()
        if not INDEX_NAME.fullmatch(self.name) or self.name in (".", ".."):
            raise LoadRefused(f"invalid index name {name!r}")
        super().__init__(spark, f"{root}/{self.name}")

    def load(
        self,
        df: DataFrame,
        options: IndexOptions = IndexOptions(),
        recreate: bool = False,
        delivery: Delivery | None = None,
    ) -> None:
        """Load rows, creating the index if it is missing or ``recreate`` is set.

        All validation runs before any write. Rows without a valid key are quarantined. A
        ``delivery`` that has already been loaded is skipped.
        """
        before = self.snapshot()
        if before.has_loaded(delivery):
            return
        if recreate:
            before = before.emptied()

        strategy, options = resolve_strategy(options.strategy), _with_stored_rules(
            before, options
        )
        keep_null_dates = options.keep_null_dates
        if options.date_suffix:
            df = parse_date_suffix_columns(df)
            keep_null_dates = keep_null_dates or date_suffix_columns(df)
        reject_reserved_columns(
            df, LOAD, BUCKET, FILE, REASON_COLUMN, _WRITES, _ORDER, upsert.VERSIONS
        )
        rules = _resolve_rules(before, df, options)
        has_key = bool(rules["key"])
        buckets = _choose_buckets(df) if has_key else Buckets(ID_COLUMN, 1)
        df, options = _preserve_order_precision(df, options)
        incoming_df, rejected_df = to_documents(
            df, options.key, options.safe_ids, keep_null_dates
        )
        schema = merge_schemas(
            before.schema(DOCUMENTS), incoming_df.drop(_ORDER).schema
        )

        changed_df = (
            _get_changed_documents(before, incoming_df, strategy, options)
            if has_key
            else incoming_df
        )
        if upsert.VERSIONS in changed_df.columns:
            schema = merge_schemas(schema, changed_df.select(upsert.VERSIONS).schema)

        load = Load(before, replacing=has_key and strategy != "skip")
        *_, dictionary_changed = run_concurrently(
            self.spark,
            lambda: load.write(
                DOCUMENTS, changed_df.drop(_ORDER), schema=schema, buckets=buckets
            ),
            lambda: load.quarantine(rejected_df.drop(_ORDER)),
            lambda: _store_dictionary(load, options.dictionary),
        )
        settings = load.manifest.settings
        if analysers := rules["analysers"]:
            terms_stale = dictionary_changed or analysers != settings.get("analysers")
            _store_terms(
                load, analysers, buckets, rebuild=terms_stale and before.has(DOCUMENTS)
            )
        if searchable := rules["searchable"]:
            _store_postings(
                load, searchable, rebuild=searchable != settings.get("searchable")
            )
        settings.update(rules, mappings=declared_mappings(schema, analysers))
        load.publish(delivery)

    def documents(self, counted: bool = False) -> DataFrame:
        """Return the current documents, with ``_id`` and the fields from all loads.

        If ``counted`` is set, add ``load_count``, the number of loads that wrote each document.
        """
        snapshot = self.snapshot()
        documents_df = (
            _read_documents_with_write_counts(snapshot)
            if counted
            else _read_stored_documents(snapshot)
        )
        return documents_df.withColumnRenamed(_WRITES, "load_count").drop(
            upsert.VERSIONS
        )

    def terms(self) -> DataFrame:
        """Return the current documents' terms as ``_id``, ``field``, ``term`` and ``position``."""
        return analysis.explode_term_lists(_read_stored_terms(self.snapshot()))

    def word_lists(self, field: str) -> DataFrame:
        """Return an analysed field as ``doc`` and ``terms`` for ranked and phrase search."""
        snapshot = self.snapshot()
        if field not in snapshot.manifest.settings.get("analysers", {}):
            raise KeyError(f"the index {self.name} does not analyse {field}")
        term_lists_df = _read_stored_terms(snapshot).filter(col("field") == field)
        return term_lists_df.select(col(ID_COLUMN).alias("doc"), "terms")

    def postings(self, field: str, terms: DataFrame) -> DataFrame:
        """Return a searchable field's ``doc``, ``term`` and ``positions`` for at least ``terms``.

        The distinct terms are collected first. If there are at most ``PUSHED_TERMS``, they are
        pushed down as a filter so Parquet can skip non-matching parts of the sorted files.
        """
        snapshot = self.snapshot()
        if field not in snapshot.manifest.settings.get("searchable", ()):
            raise KeyError(
                f"the field {field} of the index {self.name} is not searchable"
            )
        predicate = col("field") == field
        term_rows = terms.select("term").distinct().take(PUSHED_TERMS + 1)
        if len(term_rows) <= PUSHED_TERMS:
            predicate &= col("term").isin([term for (term,) in term_rows])
        postings_df = snapshot.current(
            POSTINGS, [ID_COLUMN], owner=DOCUMENTS, where=predicate
        )
        return postings_df.select(col(ID_COLUMN).alias("doc"), "term", "positions")

    def analysers(self) -> analysis.Analysers:
        """Return the analysers configured for each analysed field."""
        return self.snapshot().manifest.settings.get("analysers", {})

    def mappings(self) -> dict:
        """Return the declared mappings for date, double and analysed fields."""
        return self.snapshot().manifest.settings.get("mappings", {})

    def term_changes(self, since: Snapshot) -> DataFrame:
        """Return the terms added and removed since an earlier snapshot."""
        snapshot = self.snapshot()
        new_loads = snapshot.loads_since(since, TERMS)
        if new_loads and snapshot.loads(TERMS)[0] not in new_loads:
            written_ids_df = snapshot.scan(DOCUMENTS, new_loads).select(ID_COLUMN)
            old_terms_df = _read_stored_terms(
                since, among=KeyLookup(written_ids_df, ID_COLUMN)
            )
        else:
            written_ids_df = None
            old_terms_df = _read_stored_terms(since)
        return analysis.term_changes(
            old_terms_df, _read_stored_terms(snapshot, loads=new_loads), written_ids_df
        )

    def _rewrite(self, before: Snapshot, load: Load) -> None:
        documents_df = _read_documents_with_write_counts(before)
        schema = merge_schemas(
            before.schema(DOCUMENTS), documents_df.select(_WRITES).schema
        )
        buckets = _choose_buckets(before.scan(DOCUMENTS))
        write_options = {"whole": True, "buckets": buckets}
        load.write(DOCUMENTS, documents_df, schema=schema, **write_options)
        if before.has(TERMS):
            load.write(
                TERMS,
                _repartition_by_bucket(_read_stored_terms(before), buckets),
                **write_options,
            )
        if before.has(POSTINGS):
            postings_df = before.current(POSTINGS, [ID_COLUMN], owner=DOCUMENTS)
            load.write(
                POSTINGS,
                postings_df.orderBy("field", "term", ID_COLUMN),
                ["field"],
                whole=True,
            )


def _choose_buckets(df: DataFrame) -> Buckets:
    """Choose one bucket per shuffle partition, matching the partitioning of the merge output.

    Fall back to a single bucket if the files would be tiny (under 1/16 of a scan task each).
    """
    num_tasks = estimate_scan_tasks(df)
    num_partitions = get_shuffle_partitions(df)
    # Spark reports a huge size estimate for inputs without statistics, such as local data.
    return Buckets(
        ID_COLUMN,
        num_partitions if max(1, num_partitions / 16) < num_tasks < 2**32 else 1,
    )


def _repartition_by_bucket(df: DataFrame, buckets: Buckets) -> DataFrame:
    return (
        df.repartition(buckets.count, ID_COLUMN)
        if buckets.count > 1
        else df.hint("rebalance")
    )


def _read_stored_documents(snapshot: Snapshot, **filters) -> DataFrame:
    return snapshot.current(DOCUMENTS, [ID_COLUMN], **filters).drop(_WRITES)


def _read_stored_terms(snapshot: Snapshot, **filters) -> DataFrame:
    """Read the current terms, stored as arrays per document and field to cut write and join cost."""
    return snapshot.current(TERMS, [ID_COLUMN], owner=DOCUMENTS, **filters)


def _read_documents_with_write_counts(snapshot: Snapshot) -> DataFrame:
    history_df = snapshot.scan(DOCUMENTS)
    write_count = coalesce(_WRITES, lit(1)) if _WRITES in history_df.columns else lit(1)
    latest_df = merge.get_latest_per_key(
        history_df, ID_COLUMN, LOAD, _all_writes=F.sum(write_count).cast("int")
    )
    return latest_df.drop(LOAD, _WRITES).withColumnRenamed("_all_writes", _WRITES)


def _with_stored_rules(before: Snapshot, options: IndexOptions) -> IndexOptions:
    """Apply the index's stored settings to ``options``, raising ``LoadRefused`` on a conflict."""
    settings = before.manifest.settings
    key_columns = parse_names(options.key)
    if settings.get("key", key_columns) != key_columns:
        raise LoadRefused(
            f"the index has the key {settings['key']}, not {key_columns}; recreate it instead"
        )
    safe_ids = settings.get("safe_ids", options.safe_ids)
    if len(key_columns) > 1 and options.safe_ids != safe_ids:
        raise LoadRefused(
            f"the index has safe_ids={safe_ids}, so no incoming id would match"
        )
    version = settings.get("version", options.version)
    if options.version not in (None, version):
        raise LoadRefused(
            f"the index was loaded with version={version}, so its documents cannot be compared "
            f"by {options.version}; declare the version in the first load"
        )
    date_suffix = options.date_suffix or settings.get("date_suffix", False)
    return replace(options, version=version, date_suffix=date_suffix)


def _resolve_rules(before: Snapshot, df: DataFrame, options: IndexOptions) -> dict:
    """Validate the input against the options and return the settings to persist."""
    if options.version:
        merge.require_version_column(df, options.version)
    if options.dictionary is not None:
        require_columns(options.dictionary, ["word"], "dictionary")
    searchable = parse_names(options.searchable)
    analysis.require_text_fields(df, searchable)
    return {
        "key": parse_names(options.key),
        "safe_ids": options.safe_ids,
        "version": options.version,
        "date_suffix": options.date_suffix,
        "analysers": _merge_analysers(before, df, options),
        "searchable": sorted(
            {*before.manifest.settings.get("searchable", ()), *searchable}
        ),
    }


def _preserve_order_precision(
    df: DataFrame, options: IndexOptions
) -> tuple[DataFrame, IndexOptions]:
    """Copy the ordering columns into a struct if normalisation would truncate or round any."""
    order_columns = merge.resolve_order_columns(df, options.order_by)
    if not any(map(is_rewritten, df.select(order_columns).schema)):
        return df, options
    return df.withColumn(_ORDER, struct(order_columns)), replace(
        options, order_by=_ORDER
    )


def _get_changed_documents(
    before: Snapshot, incoming_df: DataFrame, strategy: str, options: IndexOptions
) -> DataFrame:
    """Return the documents to write under the given strategy.

    ``skip`` reads only the stored ids, and ``replace`` reads at most the ids and versions.
    """
    has_documents = before.has(DOCUMENTS)
    id_lookup = KeyLookup(incoming_df, ID_COLUMN)
    version = options.version
    if strategy == "upsert":
        stored_df = (
            _read_stored_documents(before, among=id_lookup) if has_documents else None
        )
        return upsert.compute_upserted_rows(
            stored_df, incoming_df, ID_COLUMN, options.order_by, version
        )
    version_columns = [version] if version else []
    order_by = parse_names(options.order_by)
    order_by = (
        order_by + version_columns if strategy == "skip" else version_columns + order_by
    )
    if strategy == "skip" and has_documents:
        return merge.get_new_rows(
            before.scan(DOCUMENTS, among=id_lookup), incoming_df, ID_COLUMN, order_by
        )
    latest_df = merge.get_latest_per_key(incoming_df, ID_COLUMN, order_by)
    if version and has_documents:
        # A document's version never decreases, so superseded rows need not be filtered out.
        stored_df = before.scan(DOCUMENTS, among=id_lookup).filter(
            column(version).isNotNull()
        )
        stored_df = prevent_large_broadcast(
            stored_df.select(ID_COLUMN, column(version))
        )
        return merge.drop_superseded(latest_df, stored_df, [ID_COLUMN], version)
    return latest_df


def _merge_analysers(before: Snapshot, df: DataFrame, options: IndexOptions) -> dict:
    """Validate the requested analysers and merge them with the stored ones."""
    requested = analysis.parse_analysers(options.analysers)
    analysis.require_text_fields(df, requested)
    has_dictionary = options.dictionary is not None or before.has(DICTIONARY)
    if analysis.needs_dictionary(requested) and not has_dictionary:
        raise LoadRefused(f"the analysers {options.analysers!r} need a dictionary")
    return analysis.combine_analysers(
        before.manifest.settings.get("analysers", {}), requested
    )


def _store_dictionary(load: Load, words: DataFrame | None) -> bool:
    """Write the dictionary if it differs from the stored one, and return whether it changed."""
    if words is None:
        return False
    words = Dictionary(words).words
    if load.has(DICTIONARY):
        combined_df = words.unionByName(load.scan(DICTIONARY).select("word"))
        if combined_df.groupBy("word").count().filter(col("count") == 1).isEmpty():
            return False
    load.write(DICTIONARY, words, whole=True)
    return True


def _store_terms(
    load: Load, analysers: analysis.Analysers, buckets: Buckets, rebuild: bool
) -> None:
    """Write terms from the stored documents, so superseded or skipped rows produce none."""
    documents_df = load.written(DOCUMENTS)
    if rebuild:
        buckets = _choose_buckets(load.scan(DOCUMENTS))
        documents_df = _repartition_by_bucket(_read_stored_documents(load), buckets)
    if buckets.count == 1:
        documents_df = repartition_small_scan(documents_df)
    dictionary = Dictionary(load.scan(DICTIONARY)) if load.has(DICTIONARY) else None
    terms_df = analysis.term_lists(documents_df, analysers, dictionary)
    load.write(TERMS, terms_df, whole=rebuild, buckets=buckets)


def _store_postings(load: Load, fields: list[str], rebuild: bool) -> None:
    documents_df = _read_stored_documents(load) if rebuild else load.written(DOCUMENTS)
    postings_df = analysis.field_postings(repartition_small_scan(documents_df), fields)
    load.write(POSTINGS, postings_df, ["field"], whole=rebuild)
