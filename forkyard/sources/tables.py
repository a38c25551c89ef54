"""Where loads keep their state, and how they commit it.

Staging, detail and mart tables, as well as load cursors, are parquet tables in
a shared folder.  The folder comes from the session: ``spark.checkpoint.dir``
first (the cluster's shared checkpoint location), else the SQL warehouse
directory.  Nothing is written to a machine-local temporary folder.

A :class:`VersionedTable` never overwrites the files it reads: every commit
writes a complete new version into its own directory and then appends one row
to a small commit log.  Readers follow the log, so a load that dies half way
leaves the last committed version in place, and rerunning it rewrites the same
version directory from the same inputs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Only a local session may do without one: it then uses the SQL warehouse folder,
    which on a cluster could be a disk that other machines do not see.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.split("[")[0] == "local":
        base = spark.conf.get("spark.sql.warehouse.dir")
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return base.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_folder(spark)}/forkyard/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, pointing it at the shared folder."""
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current
    folder = f"{shared_folder(spark)}/forkyard/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("note", T.StringType()),
    ]
)


class VersionedTable:
    """A parquet table committed as numbered versions plus an append-only log."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, new: bool = False):
        """``new=True`` declares a folder this run just created, so nothing is looked up."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known = new
        self._latest: int | None = None

    def _data(self, version: int) -> str:
        return f"{self.root}/data/version={version:08d}"

    def _log(self) -> str:
        return f"{self.root}/log"

    def latest_version(self) -> int | None:
        if self._known:
            return self._latest
        try:
            row = self.spark.read.schema(_LOG_SCHEMA).parquet(self._log()).agg(F.max("version")).first()
        except AnalysisException as err:
            if not no_table_yet(err):
                raise
            return None
        self._known = True
        self._latest = None if row is None or row[0] is None else int(row[0])
        return self._latest

    def read(self, version: int | None = None) -> DataFrame:
        """A committed version (the latest by default); empty if none exists."""
        if version is None:
            version = self.latest_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._data(version))

    def commit(self, df: DataFrame, version: int, note: str = "") -> int:
        """Write ``df`` as ``version`` (replacing a partial earlier attempt), then log it.

        Returns the number of rows written, counted by the write itself.
        """
        written = Observation("written")
        df.select(*self.schema.fieldNames()).observe(written, F.count(F.lit(1)).alias("rows")).write.mode(
            "overwrite"
        ).parquet(self._data(version))
        rows = int(written.get["rows"])
        entry = self.spark.createDataFrame([(version, rows, note)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log())
        if self._known:
            self._latest = version if self._latest is None else max(self._latest, version)
        return rows


_PARTITION_LOG = "version long, _run string, _part string"

#: Files into which each rewritten partition is spread.
FILES_PER_PARTITION = 8


def _current_partitions(spark: SparkSession, path: str) -> DataFrame:
    """The run that last committed each partition: ``_part``, ``_run``, ``version``."""
    try:
        log = spark.read.schema(_PARTITION_LOG).parquet(f"{path}/log")
    except AnalysisException as err:
        if not no_table_yet(err):
            raise
        log = spark.createDataFrame([], _PARTITION_LOG)
    return log.groupBy("_part").agg(F.max_by("_run", "version").alias("_run"), F.max("version").alias("version"))


def _commit_partitions(run: DataFrame, path: str) -> None:
    """Make a run's partitions the current ones: a single file, which appears whole or not at all."""
    run.coalesce(1).write.mode("append").parquet(f"{path}/log")


def upsert_partitions(spark: SparkSession, path: str, batch: DataFrame, keys: list[str], order_by: list[str],
                      partition: Column, schema: T.StructType, keep_newer: bool = False) -> int:
    """Upsert ``batch`` into the table at ``path``, rewriting only the partitions it touches.

    The table is partitioned by ``partition``, an expression of attributes that
    never change for a key (an id range, the month of an order), so all rows of
    a key live in one partition.  Touched partitions are merged into a new folder
    for this run, and one small log file then makes them the current ones.  No
    stored file is ever replaced: if a run stops at any point, readers keep seeing
    the last committed rows, and running the batch again gives the same table.
    ``keep_newer`` keeps a stored row that is newer than the batch's.  One writer at
    a time may use a table.  Returns the number of partitions rewritten.
    """
    from forkyard.operators.merge import upsert

    # Partition values are written as "p<value>" so that reading them back never
    # infers a number and renames a directory (064 would come back as 64).
    part = F.concat(F.lit("p"), F.coalesce(partition.cast("string"), F.lit("")))
    tagged = batch.select(*schema.fieldNames()).withColumn("_part", part)
    touched = tagged.select("_part").distinct()
    current = _read_current(spark, path, schema).join(touched, "_part", "left_semi")
    merged = upsert(current.select(*schema.fieldNames(), "_part"), tagged, keys, [*order_by], keep_newer=keep_newer)
    version = (_current_partitions(spark, path).agg(F.max("version")).first()[0] or 0) + 1
    run = uuid.uuid4().hex
    bucket = F.pmod(F.xxhash64(*keys), F.lit(FILES_PER_PARTITION))
    merged.repartition("_part", bucket).write.partitionBy("_part").parquet(f"{path}/data/_run={run}")
    try:
        written = spark.read.parquet(f"{path}/data/_run={run}").select("_part").distinct()
    except AnalysisException as err:  # an empty batch writes no partition
        if not no_table_yet(err):
            raise
        return 0
    entries = written.select(F.lit(version).cast("long").alias("version"), F.lit(run).alias("_run"), "_part")
    rewritten = entries.count()
    _commit_partitions(entries, path)
    return rewritten


def _read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    current = _current_partitions(spark, path).select("_run", "_part")
    try:
        stored = spark.read.option("basePath", f"{path}/data").parquet(f"{path}/data")
    except AnalysisException as err:
        if not no_table_yet(err):
            raise
        return spark.createDataFrame([], schema).withColumn("_part", F.lit(""))
    return stored.join(current, ["_run", "_part"], "left_semi").select(*schema.fieldNames(), "_part")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The committed rows of a table written by :func:`upsert_partitions`, without its partition column."""
    return _read_current(spark, path, schema).drop("_part")


def no_table_yet(err: AnalysisException) -> bool:
    """True when a read failed only because nothing has been written at the path yet;
    any other failure must not be mistaken for an empty table, or an upsert would drop rows."""
    return err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
