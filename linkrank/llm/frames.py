"""Helpers shared by the corpus operators: narrow inputs, written stages, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from linkrank.session import written

__all__ = ["ascii_lower", "by_batch", "filter_side", "join_groups", "texts", "written"]

#: Groups that are broadcast because of their many rows, at most.
LARGE_GROUPS = 10_000
#: Keys that are broadcast to filter a table of texts, at most; as numbers they take some 100 MB.
FILTER_KEYS = 4_000_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and the named columns, nothing else."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def ascii_lower(text):
    """Lower-case A-Z only; pure ASCII texts take the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def by_batch(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], dict]], schema: str) -> DataFrame:
    """Map Arrow batches with a function built once per task.

    ``make()`` returns a function from a batch to columns in schema order.
    """
    fields = StructType.fromDDL(schema).fields
    names, types = [f.name for f in fields], [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            out = step(batch)
            yield pa.RecordBatch.from_arrays(
                [out[n].cast(t) if isinstance(out[n], (pa.Array, pa.ChunkedArray)) else pa.array(out[n], type=t)
                 for n, t in zip(names, types)], names=names)

    return df.mapInArrow(run, schema)



def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join rows with their group's row by ``key``, however many rows a group has.

    ``groups`` has one row per key and the number of its rows in ``size``.  A
    group that holds more than one in ``LARGE_GROUPS`` of all rows would fill a
    task of its own; there are fewer than ``LARGE_GROUPS`` of them, so these are
    broadcast.  Rows without a group are left out.
    """
    groups = written(groups, "groups")
    usual = (groups.agg(F.sum("size")).first()[0] or 0) // LARGE_GROUPS
    large = F.broadcast(groups.where(F.col("size") > usual))
    rest = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col("size") <= usual), key)
    return rows.join(large, key).unionByName(rest)


def filter_side(keys: DataFrame) -> DataFrame:
    """Stored keys to filter whole texts by: broadcast while they are few enough, so that the texts stay in place.

    Beyond ``FILTER_KEYS`` both sides are shuffled.
    """
    return F.broadcast(keys) if keys.count() <= FILTER_KEYS else keys
