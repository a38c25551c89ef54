"""Loyalty tables read from their database with Spark's JDBC source.

The outbox, bonus users and ranks are read past an id cursor.  The cursor is
part of the query sent to the database, so only new rows travel, and the read
is split into ``partitions`` id ranges between the cursor and the current
maximum so that executors fetch in parallel.  Rows come back in no particular
order; the loads order and cap them in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def after_id_query(table: str, cursor: int, id_column: str = "id") -> str:
    """The subquery that reads rows past the cursor."""
    return f"(SELECT * FROM {table} WHERE {id_column} > {int(cursor)}) AS batch"


def id_range_options(cursor: int, max_id: int, partitions: int, id_column: str = "id") -> dict[str, str]:
    """Options that split ``(cursor, max_id]`` into ``partitions`` parallel range reads."""
    lower, upper = int(cursor) + 1, max(int(max_id), int(cursor) + 1)
    return {
        "partitionColumn": id_column,
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(max(1, min(partitions, upper - lower + 1))),
    }


def read_after_id(spark: SparkSession, url: str, table: str, cursor: int, max_id: int, partitions: int = 8,
                  id_column: str = "id", **connection: str) -> DataFrame:
    """Rows of ``table`` with ``id_column`` above ``cursor``, read in parallel id ranges.

    ``max_id`` bounds the ranges (rows above it are still read, by the last
    range); ``connection`` holds driver options such as ``user``,
    ``password`` and ``driver``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", after_id_query(table, cursor, id_column))
    for k, v in {**id_range_options(cursor, max_id, partitions, id_column), **connection}.items():
        reader = reader.option(k, v)
    return reader.load()
