"""A persisted Bloom filter of an index's IDs, for membership checks in later loads."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keystow.functions.names import column
from keystow.operators import bloom
from keystow.sources.files import Folder

_BLOCKS_PER_FILE = 1_000_000
_SETTINGS_FILE = "_summary.json"


class IdSummary:
    """A Bloom filter of IDs stored at ``path``. It uses about 2.5 bytes per ID."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def build(self, df: DataFrame, id_column: str) -> None:
        """Build and write the filter. The directory must not exist. Duplicate IDs are allowed."""
        block_count = bloom.required_block_count(df, [id_column])
        blocks = bloom.build_bloom_filter(df, [id_column], block_count)
        file_count = math.ceil(block_count / _BLOCKS_PER_FILE)
        blocks.repartition(file_count, "_block_no").write.parquet(self.folder.path)
        self.folder.create_text(
            _SETTINGS_FILE, json.dumps({"block_count": block_count})
        )

    def screen(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return each distinct ID with a ``maybe_present`` flag, which has no false negatives."""
        block_count = json.loads(self.folder.read_text(_SETTINGS_FILE))["block_count"]
        schema = ", ".join(f"{name} long" for name in bloom.BLOCK_COLUMNS)
        blocks = self.spark.read.schema(schema).parquet(self.folder.path)
        ids = df.select(column(id_column)).distinct()
        return ids.join(
            blocks, bloom.might_contain([id_column], block_count), "left"
        ).select(column(id_column), col("_block_no").isNotNull().alias("maybe_present"))
