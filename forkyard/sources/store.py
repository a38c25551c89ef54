"""Stored tables that a load changes together.

A load writes its changes once, by partition, into a folder of its own.  Partitions that only
gain rows take that folder as it is; only those with replaced or removed rows are written anew.
A small commit file then makes all this current, together with the load's cursors.
No stored file is replaced: a load that stops half way changes nothing, and the next one
starts from the last commit.  One load at a time may write to a store.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forkyard.operators.merge import same_keys
from forkyard.sources.tables import no_table_yet

#: A partition in this many folders is written anew, into one, when it next gains rows.
MOST_FOLDERS = 8


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty table that Spark knows to be empty when it plans, so that it drops joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class StoredTable:
    """Columns as DDL, the key, and the partition of a row as SQL over columns that never change for a key."""

    columns: str
    keys: tuple[str, ...] = ()
    partition: str = "''"

    def typed(self) -> list[Column]:
        """The columns, cast to their declared types."""
        return [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(self.columns)]


@dataclass
class Counts:
    inserted: int = 0
    updated: int = 0
    removed: int = 0


class TableStore:
    """The tables under ``root`` as of their last commit, and the load that is changing them."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, StoredTable]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        state = self._last_commit()
        self.number: int = state["load"]
        #: For each table, the folders that hold each partition's rows.
        self.folders: dict[str, dict[str, list[str]]] = state["folders"]
        self.cursors: dict[str, object] = state["cursors"]
        self.begin()

    def _last_commit(self) -> dict:
        try:
            commits = self.spark.read.schema("load long, state string").parquet(f"{self.root}/commits")
            last = commits.orderBy(F.desc("load")).first()
        except AnalysisException as err:
            if not no_table_yet(err):
                raise
            last = None
        return json.loads(last.state) if last else {"load": 0, "folders": {}, "cursors": {}}

    def begin(self) -> None:
        """Start a load: its files get a folder of their own and its counts start at zero."""
        self.load = f"{self.number + 1:06d}-{uuid.uuid4().hex[:8]}"
        self.counts: dict[str, Counts] = {}

    def commit(self) -> None:
        """Make all that the load wrote current at once, with the cursors as they are now."""
        self.number += 1
        state = json.dumps({"load": self.number, "folders": self.folders, "cursors": self.cursors})
        row = self.spark.createDataFrame([(self.number, state)], "load long, state string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        self.begin()

    def _partition(self, name: str) -> Column:
        value = F.coalesce(F.expr(self.tables[name].partition).cast("string"), F.lit(""))
        return F.concat(F.lit("p"), F.regexp_replace(value, "[^A-Za-z0-9-]", "_"))

    def partitions_of(self, name: str, rows: DataFrame) -> set[str]:
        """The partitions of a table that rows belong to.  There are as many as months or id prefixes, not as rows."""
        return {row[0] for row in rows.select(self._partition(name)).distinct().collect()}

    def read(self, name: str, partitions: set[str] | None = None) -> DataFrame:
        """A table's rows, or those in some of its partitions, as this load has left them."""
        columns, folders = self.tables[name].columns, self.folders.get(name, {})
        chosen = folders if partitions is None else partitions & set(folders)
        paths = [f"{self.root}/tables/{name}/{folder}/part={part}" for part in sorted(chosen) for folder in folders[part]]
        return self.spark.read.schema(columns).parquet(*paths) if paths else no_rows(self.spark, columns)

    def near(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored rows in those partitions that ``rows`` belong to."""
        if not self.folders.get(name):
            return self.read(name)
        return self.read(name, self.partitions_of(name, rows))

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write an intermediate result of the load once, and read it back.

        Without rows, the result is a constant, so that Spark drops the steps that depend on it.
        """
        path = f"{self.root}/loads/{self.load}/{name}"
        rows.write.parquet(path)
        kept = self.spark.read.schema(rows.schema).parquet(path)
        return no_rows(self.spark, rows.schema) if kept.isEmpty() else kept

    def _write(self, name: str, rows: DataFrame, folder: str) -> set[str]:
        """Write rows by partition into a folder of a table; returns the partitions that have some.

        Each task writes what it has of a partition, so rows are not dealt out once more for their files.
        """
        path = f"{self.root}/tables/{name}/{folder}"
        rows.withColumn("part", self._partition(name)).write.partitionBy("part").parquet(path)
        files = self.spark.read.schema(self.tables[name].columns).parquet(path).inputFiles()
        return {re.search(r"/part=([^/]+)/", file).group(1) for file in files}

    def _use(self, name: str, folder: str, parts: set[str], replaced: set[str]) -> None:
        """Let partitions of a table have their rows in a folder too, after dropping what the replaced ones had."""
        folders = {part: held for part, held in self.folders.get(name, {}).items() if part not in replaced}
        for part in parts:
            folders[part] = [*folders.get(part, []), folder]
        self.folders = {**self.folders, name: folders}

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a table without a key.  Returns them as written."""
        parts = self._write(name, rows.select(*self.tables[name].typed()), self.load)
        self._use(name, self.load, parts, set())
        return self._written(name, self.load, parts, self.tables[name].columns)

    def _written(self, name: str, folder: str, parts: set[str], schema: StructType | str) -> DataFrame:
        paths = [f"{self.root}/tables/{name}/{folder}/part={part}" for part in sorted(parts)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else no_rows(self.spark, schema)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of a table."""
        if self.folders.get(name) or not rows.isEmpty():
            parts = self._write(name, rows.select(*self.tables[name].typed()), self.load)
            self._use(name, self.load, parts, set(self.folders.get(name, {})))

    def rewrite(self, name: str, rows: DataFrame, partitions: set[str]) -> None:
        """Put ``rows`` in the place of all rows of some partitions of a table, which they must belong to."""
        folder = f"{self.load}-rewritten"
        self._use(name, folder, self._write(name, rows.select(*self.tables[name].typed()), folder), partitions)

    def change(self, name: str, changes: DataFrame) -> DataFrame:
        """Apply rows with a ``change``: inserted (the table holds no row of that key), updated (in place of
        the row of that key), same (likewise, but not counted) or removed.

        Returns them as written.
        """
        table = self.tables[name]
        types = {field.name: field.dataType for field in StructType.fromDDL(table.columns)}
        changes = changes.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in changes.columns])
        touched = self._write(name, changes, self.load)
        saved = self._written(name, self.load, touched, changes.schema)
        # As many rows as partitions, times the kinds of change.
        counts = saved.groupBy(self._partition(name).alias("part"), "change").count().collect() if touched else []
        self.counts[name] = Counts(*(sum(n for _, change, n in counts if change == kind) for kind in ("inserted", "updated", "removed")))
        held = self.folders.get(name, {})
        merged = {part for part, change, _ in counts if change != "inserted" or len(held.get(part, [])) >= MOST_FOLDERS}
        self._use(name, self.load, touched - merged, set())
        if merged:
            stored, new = self.read(name, merged), self._written(name, self.load, merged, changes.schema)
            keys = new.where("change != 'inserted'").select(*table.keys)
            kept = stored.join(keys, same_keys(stored, keys, table.keys), "left_anti")
            rows = kept.unionByName(new.where("change != 'removed'").select(*table.typed()))
            self._use(name, f"{self.load}-merged", self._write(name, rows, f"{self.load}-merged"), merged)
        return saved

    def unused_files(self) -> DataFrame:
        """Paths of the files that the last commit does not need: replaced partitions and what loads kept on their way.

        Nothing here deletes them.  Until someone does, values that were replaced or erased can be
        read in them.  While a load runs, or results of one are in use, its own files are needed too.
        """
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            [f"{self.root}/tables", f"{self.root}/loads"]).select("path")
        used = [(f"{name}/{folder}/part={part}",) for name, parts in self.folders.items() for part, folders in parts.items()
                for folder in folders]
        current = self.spark.createDataFrame(used, "partition string")
        partition = F.regexp_extract("path", "/tables/([^/]+/[^/]+/part=[^/]+)/[^/]+$", 1)
        return files.withColumn("partition", partition).join(current, "partition", "left_anti").select("path")
