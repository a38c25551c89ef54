"""Token-id files: Parquet tables of whole tokenised documents in id order.

Each row holds a document's ids as a list column.  Ids are dictionary-encoded
(a vocabulary fits in one dictionary page, leaving at most 16 bits an id for a
vocabulary of 50,000), row groups are small and pages have a row limit, so that
with Parquet's page indexes a reader can fetch the tokens of a few documents, or
only the lengths of all of them, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.words import text_tokenizer

#: Writer settings: dictionary pages for ids, 32 MB row groups, pages of at most 256 KB or 1,000 documents.
LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every whole text and write the ids to ``folder`` in ascending id order.

    Columns of the files: ``doc_id``, ``part`` (files' range of ids, ascending),
    ``start_in_part`` (ids before the document in its part), ``n_tokens`` and
    ``tokens``, which ends with ``end_id`` unless that is None.

    A null text counts as empty.  Null ids come first; rows with equal ids are
    ordered by their texts.  Other columns of ``docs`` are not written.
    """
    rows = (
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .select("doc_id", F.spark_partition_id().alias("part"), "text")
    )
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokenizer(tokenizer)
        before = 0
        for batch in slices(batches):
            ids = [found + end for found in tokens.encode(texts(batch.column(2)))]
            lengths = np.array([len(x) // 4 for x in ids], np.int64)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(before + bounds[:-1]),
                    pa.array(lengths),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values),
                ],
                names=["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
            )
            before += int(bounds[-1])

    schema = T.StructType(
        [
            rows.schema["doc_id"],
            T.StructField("part", T.IntegerType()),
            T.StructField("start_in_part", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("tokens", T.ArrayType(T.IntegerType())),
        ]
    )
    rows.mapInArrow(encode, schema).write.options(**LAYOUT).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of written token files: ``doc_id``, ``start``, ``n_tokens``, ``tokens``.

    ``start`` counts the ids of all documents before this one.  It needs one row
    per part of the files, so a reader of lengths alone never reads tokens.
    """
    files = spark.read.parquet(folder)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per part, not per document
    offsets = parts.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens"
    )


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens = batch.column(batch.schema.get_field_index("tokens"))
            bounds = tokens.offsets.to_numpy()
            values = memoryview(tokens.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]
            kept = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "tokens"]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sums, pa.int64())],
                names=[*(name for name in batch.schema.names if name != "tokens"), "ids_crc32"],
            )

    fields = [field for field in documents.schema.fields if field.name != "tokens"]
    return documents.mapInArrow(checksum, T.StructType([*fields, T.StructField("ids_crc32", T.LongType())]))
