"""Gapless positions in a total order, ranked in parallel.

A window without partitions would sort a whole table in one task. Here the rows are cut into ranges of
the order, each range is sorted by a task of its own, and it starts where the ranges before it end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmaker.operators.stage import materialize

# monotonically_increasing_id keeps the partition above this many bits, and the place in it below.
PLACE_BITS = 33


def numbered(rows: DataFrame, order: list, name: str = "place") -> DataFrame:
    """``rows`` with ``name``: 0 for the first row in the order of ``order``, then up without gaps.

    ``order`` takes column names or expressions such as ``F.desc("n")``; nulls come first in ascending
    order. Rows that it leaves tied are numbered in any order, so it should name every difference that
    matters. The sorted rows are written once to the shared work folder, which fixes their numbers.
    """
    ordered = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .withColumn("_at", F.monotonically_increasing_id()))
    ordered = materialize(ordered, "numbered")
    part = F.shiftright("_at", PLACE_BITS)
    # One row for each range, so this small window and the broadcast are bounded by the partition count.
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_held"))
    before = F.sum("_held").over(Window.orderBy("_part")) - F.col("_held")
    starts = sizes.select("_part", before.alias("_start"))
    place = F.col("_start") + F.col("_at") - F.shiftleft("_part", PLACE_BITS)
    return (ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(name, place).drop("_part", "_at", "_start"))
