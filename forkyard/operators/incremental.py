"""Incremental reads behind high-water marks, and the cursors that hold them.

A cursor is the largest value of the column a load filters on.  The next batch
is the rows past the cursor, optionally capped: the cap picks the smallest
values, and a timestamp batch is extended through every row tied at its edge so
that no tie is split between two batches.  The cursor is applied as a literal
so the filter reaches the parquet scan.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.functions.time import literal_like

CURSOR_SCHEMA = T.StructType(
    [
        T.StructField("workflow_key", T.StringType()),
        T.StructField("last_loaded_id", T.LongType()),
        T.StructField("last_loaded_ts", T.TimestampNTZType()),
    ]
)


def after_id(df: DataFrame, col: str, cursor: int | None, limit: int | None = None) -> DataFrame:
    """Rows with ``col`` above ``cursor``; with a limit, the ``limit`` smallest, in order."""
    out = df if cursor is None else df.where(F.col(col) > F.lit(cursor))
    if limit is not None:
        out = out.orderBy(col).limit(limit)
    return out


def edge_of_batch(df: DataFrame, col: str, limit: int) -> Any:
    """The ``limit``-th smallest value of ``col`` (or the largest when fewer rows)."""
    top = df.select(col).orderBy(col).limit(limit)
    return top.agg(F.max(col)).first()[0]


def after_timestamp(df: DataFrame, col: str, cursor: Any, limit: int | None = None,
                    inclusive: bool = False) -> DataFrame:
    """Rows past a timestamp cursor, extended through ties at the batch edge.

    ``inclusive`` re-reads rows equal to the cursor; a ``None`` cursor reads
    everything.  With a limit the batch is every row up to and including the
    value of its ``limit``-th row in ascending order.
    """
    if cursor is None:
        rows = df
    elif inclusive:
        rows = df.where(F.col(col) >= literal_like(cursor, df.schema[col].dataType))
    else:
        rows = df.where(F.col(col) > literal_like(cursor, df.schema[col].dataType))
    if limit is None:
        return rows
    edge = edge_of_batch(rows, col, limit)
    if edge is None:
        return rows.limit(0)
    return rows.where(F.col(col) <= literal_like(edge, df.schema[col].dataType))


class Backlog:
    """Waiting rows written once in the order of ``col``, from which capped batches are taken one after another.

    Batches are those of :func:`after_timestamp`: rows tied at an edge stay together.
    """

    #: Rows that a file holds.
    FILE_ROWS = 100_000

    def __init__(self, rows: DataFrame, col: str, folder: str):
        self.spark, self.schema, self.col, self.folder = rows.sparkSession, rows.schema, col, folder
        files = rows.count() // self.FILE_ROWS + 1
        rows.repartitionByRange(files, col).sortWithinPartitions(col).write.parquet(folder)
        found = self._read(folder).groupBy("_metadata.file_name").agg(F.min(col), F.max(col), F.count(F.lit(1))).collect()
        #: Smallest and largest value, number of rows and name of each file.
        self.files = sorted((low, high, n, name) for name, low, high, n in found)

    def _read(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _after(self, cursor: Any, rows: int) -> tuple[DataFrame | None, bool]:
        """The next files after ``cursor``, with at least so many rows, and whether they are the last ones."""
        names, unread = [], 0
        left = [file for file in self.files if file[1] > cursor]
        for low, _, n, name in left:
            if unread >= rows:
                break
            names.append(f"{self.folder}/{name}")
            unread += n if low > cursor else 0
        found = self._read(*names).where(F.col(self.col) > literal_like(cursor, self.schema[self.col].dataType)) if names else None
        return found, len(names) == len(left)

    def batches(self, cursor: Any, limit: int, most: int) -> list[tuple[int, Any]]:
        """Number of rows and largest value of the next batches after ``cursor``, about ``most`` of them."""
        rows, last = self._after(cursor, limit * most)
        if rows is None:
            return []

        def edges(frames):
            held = 0
            for frame in frames:
                for value, n in zip(frame["value"], frame["n"]):
                    held += n
                    if held >= limit:
                        yield pd.DataFrame({"n": [held], "value": [value]})
                        held = 0
            if held and last:
                yield pd.DataFrame({"n": [held], "value": [value]})

        counts = rows.groupBy(F.col(self.col).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        counts = counts.coalesce(1).sortWithinPartitions("value")
        return [tuple(row) for row in counts.mapInPandas(edges, T.StructType([T.StructField("n", T.LongType()), counts.schema["value"]])).collect()]

    def numbered(self, cursor: Any, batches: list[tuple[int, Any]], name: str, first: int) -> DataFrame:
        """The rows of the next batches after ``cursor`` with the number of their batch, counted from ``first``."""
        value, kind = F.col(self.col), self.schema[self.col].dataType
        rows, _ = self._after(cursor, sum(n for n, _ in batches))
        edges = [literal_like(edge, kind) for _, edge in batches]
        number = reduce(lambda total, edge: total + (value > edge).cast("long"), edges[:-1], F.lit(first).cast("long"))
        return rows.where(value <= edges[-1]).withColumn(name, number)


def advance(state: DataFrame, workflow_key: str, batch: DataFrame, col: str, kind: str = "ts") -> DataFrame:
    """Move one workflow's cursor to the largest ``col`` of ``batch``.

    A cursor never moves back and an empty batch leaves it unchanged: the new
    value is the greater of the stored one and the batch maximum.
    """
    if kind == "id":
        new = batch.agg(F.max(col).cast("bigint").alias("last_loaded_id")).select(
            F.lit(workflow_key).alias("workflow_key"), "last_loaded_id",
            F.lit(None).cast("timestamp_ntz").alias("last_loaded_ts"),
        )
    else:
        new = batch.agg(F.max(col).cast("timestamp_ntz").alias("last_loaded_ts")).select(
            F.lit(workflow_key).alias("workflow_key"), F.lit(None).cast("bigint").alias("last_loaded_id"),
            "last_loaded_ts",
        )
    # One row per workflow, so a single task holds them and nothing is shuffled.
    return (
        state.unionByName(new)
        .coalesce(1)
        .groupBy("workflow_key")
        .agg(F.max("last_loaded_id").alias("last_loaded_id"), F.max("last_loaded_ts").alias("last_loaded_ts"))
    )
