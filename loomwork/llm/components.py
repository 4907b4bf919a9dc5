"""Links and components of rows, from those of classes of equal rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomwork.operators.components import connected_components


def class_report(members: DataFrame, links: DataFrame, edges: DataFrame, row_id: str) -> DataFrame:
    """Per-row links and component from those of classes of equal rows.

    ``members``: ``row_id``, class_id, class_size (null class: the row links with nothing).
    ``links``: class_id, n_links (rows of other classes linked directly), possibly in parts.
    ``edges``: a, b, pairs of linked class ids that connect every component.
    """
    found = (
        links.groupBy("class_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(
            connected_components(edges).withColumnRenamed("node", "class_id"), "class_id", "full"
        )
    )
    component = F.coalesce("component", "class_id", row_id)
    return members.join(found, "class_id", "left").select(
        row_id,
        (F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("class_size") - 1, F.lit(0)))
        .cast("long")
        .alias("n_links"),
        component.alias("component_id"),
        F.col(row_id).eqNullSafe(component).alias("kept"),
    )
