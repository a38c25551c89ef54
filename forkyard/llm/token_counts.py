"""Token counts per document, without making the ids."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.words import text_tokenizer


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the UTF-8 bytes and the tokens of every whole text.

    Each Python worker counts the pieces of a distinct pre-token run (a word with
    the space before it) once and multiplies by how often each text has it, so no
    ids are kept and nothing is shuffled.

    Returns the id column, ``n_bytes`` and ``n_tokens``; other columns are not
    carried, so their names cannot clash.  A null or empty text has 0 of both.
    Null and repeated ids keep their rows; an empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_tokenizer(tokenizer)
        for batch in slices(batches):
            found = texts(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(text.encode()) for text in found], pa.int64()),
                    pa.array(tokens.count(found), pa.int64()),
                ],
                names=["id", "n_bytes", "n_tokens"],
            )

    schema = T.StructType(
        [rows.schema["id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]
    )
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)
