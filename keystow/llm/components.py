"""Cluster near duplicates using connected components over groups of exact duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from keystow.operators.linking import connected_components
from keystow.operators.partitioning import join_skewed
from keystow.workspace import materialize


def with_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each ``node``, given materialized edges (``a``, ``b``).

    An isolated node forms its own component, and a null node gets a null component.
    """
    labelled = join_skewed(members, connected_components(edges), ["node"], "left")
    return labelled.withColumn("component", coalesce("label", "node")).drop("label")


def with_component_id(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``: the minimum ``id`` in each member's component, including its own."""
    labelled = materialize(with_component(members, edges), "components")
    min_ids = (
        labelled.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(F.min("id").alias("least_id"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    joined = join_skewed(
        labelled, materialize(min_ids, "least_ids"), ["component"], "left"
    )
    result = joined.withColumn("component_id", coalesce("least_id", "id"))
    return result.drop("component", "least_id")
