"""Neighbouring rows in one global order, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import col
from ..session import cut_lineage


def with_neighbour(df: DataFrame, order_by: str, value: str, name: str, following: bool = False,
                   rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``value`` of the row before (or after) in the order of ``order_by``; NULL where there is none.

    ``value`` must not be NULL.  The table is cut into ranges of its order; each range looks at its own rows, and a
    table with one row per range tells what lies beyond its edge.  So a key that holds most rows is shared by many tasks.
    """
    key = col(order_by)
    ranges = max(1, -(-df.count() // rows_per_range))
    cut = cut_lineage(df.repartitionByRange(ranges, key).withColumn("__r", F.spark_partition_id()))
    beside, pick = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    edges = cut.groupBy("__r").agg(pick(col(value), key).alias("__e"))
    beyond = edges.select("__r", beside("__e").over(Window.orderBy("__r")).alias("__b"))
    found = F.coalesce(beside(col(value)).over(Window.partitionBy("__r").orderBy(key)), F.col("__b"))
    return cut.join(F.broadcast(beyond), "__r").withColumn(name, found).drop("__r", "__b")
