"""Previous and next rows within a key's ordered history, without hot tasks.

A window partitioned by page alone would hand a page with a third of all
revisions to one task.  The histories of busy keys are therefore cut into
slices of the ordering (for edit times, a week), and rows are windowed by
``(key, slice)``.  Only the first and last row of a busy key's slice can have a
neighbour in another one; those few rows get a second window per key, ordered
across slices.  All other keys have one slice, so their rows move once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows from which a key's history is cut into slices.
BUSY_ROWS = 10_000


def with_slices(df: DataFrame, key: str, bucket: Column, counted: DataFrame | None = None) -> DataFrame:
    """Add ``slice``: the ``bucket`` of rows whose key has more than ``BUSY_ROWS`` rows, NULL for all others.

    ``counted`` gives the rows to count, if that is cheaper than counting ``df``.
    """
    busy = (df if counted is None else counted).groupBy(key).count().where(F.col("count") > BUSY_ROWS)
    return (df.join(F.broadcast(busy.select(key, F.lit(True).alias("_busy"))), key, "left")
            .withColumn("slice", F.when(F.col("_busy"), bucket)).drop("_busy"))


def with_neighbours(df: DataFrame, key: str, order_cols: Sequence[str],
                    payload_cols: Sequence[str], prev: bool = True, nxt: bool = True) -> DataFrame:
    """Add ``prev`` and/or ``next``: structs of ``order_cols + payload_cols``.

    ``df`` has the ``slice`` of ``with_slices``, which must be non-decreasing in
    the ordering within a key.  The result does not depend on the slices.
    """
    row = F.struct(*order_cols, *payload_cols)
    within = Window.partitionBy(key, "slice").orderBy(*order_cols)
    across = Window.partitionBy(key).orderBy(*order_cols)
    sides = {name: side for name, side, wanted in (("prev", F.lag, prev), ("next", F.lead, nxt)) if wanted}
    near = df.select("*", *[side(row).over(within).alias(name) for name, side in sides.items()],
                     (F.lag(F.lit(1)).over(within).isNull() | F.lead(F.lit(1)).over(within).isNull()).alias("_edge"))
    cut = F.col("slice").isNotNull() & F.col("_edge")
    edge = near.where(cut).select(*df.columns, *[F.coalesce(name, side(row).over(across)).alias(name)
                                                 for name, side in sides.items()])
    return near.where(~cut).drop("_edge").unionByName(edge).drop("slice")
