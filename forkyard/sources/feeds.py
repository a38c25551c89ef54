"""Reading the raw feeds.

Each feed is a parquet table in a source folder, read with its declared schema
so that column pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forkyard.schemas import FEEDS


def feed_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str, partitions: int | None = None) -> DataFrame:
    """One feed of ``folder`` with its declared schema.

    ``partitions`` deals the rows out anew, which helps where one unsplittable file
    feeds heavy parsing; by default the scan's own splits are kept, at any size.
    """
    feed = spark.read.schema(FEEDS[name]).parquet(feed_path(folder, name))
    return feed.repartition(partitions) if partitions else feed


def read_json_export(spark: SparkSession, path: str, name: str, mode: str = "FAILFAST") -> DataFrame:
    """A document-store export (JSON lines) read with the feed's declared schema.

    Timestamps are read as ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` text without a zone.
    ``FAILFAST`` stops on a malformed line instead of silently yielding NULLs;
    pass ``PERMISSIVE`` to keep going.
    """
    return (
        spark.read.schema(FEEDS[name])
        .option("mode", mode)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .json(path)
    )


class Feeds:
    """The eight source feeds as DataFrames.

    ``Feeds.from_folder`` reads each feed of a folder the first time it is
    used, so a query only plans the scans it needs.  Feeds can also be handed
    in directly (micro-batches, feeds cut at a point in time, test rows), and
    :meth:`replace` swaps some of them while keeping the rest.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(FEEDS)
        if unknown:
            raise TypeError(f"unknown feeds: {sorted(unknown)}")
        self._spark = spark
        self._folder = folder
        self._frames = dict(frames)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(spark, folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEEDS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._folder is None:
                raise AttributeError(f"feed {name} was not given")
            self._frames[name] = read_feed(self._spark, self._folder, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Feeds":
        return Feeds(self._spark, self._folder, **{**self._frames, **frames})
