"""Byte-level BPE encoding and decoding with recursive SQL.

Spark splits the documents; in each task, DuckDB holds the merge table and
contracts the words of a batch together: a word is a set of (position, token)
rows, and every round of one recursive query contracts the leftmost pair of
least rank in each word until no pair is left.  Words repeat a lot, so each
distinct one is contracted once per worker.  Decoding joins ids to the
vocabulary and puts their bytes together in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.words import PartCache

#: How a text is split into words before contracting: contractions, letters, numbers, others, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct runs of words that one Python worker remembers; about 250 bytes each.
REMEMBERED = 500_000
#: Bytes of new words contracted by one recursive query, which keeps the rows of every round.
BYTES_AT_ONCE = 200_000

#: ``letters`` has a row per byte of each word.  A round finds each word's leftmost pair of least
#: rank, gives its first row the merged token and empties its second row; words without a pair rest.
CONTRACT = """
WITH RECURSIVE pieces(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM letters
  UNION ALL
    SELECT word, pos,
        CASE WHEN pos = best % 4294967296 THEN merged WHEN previous = best % 4294967296 THEN NULL ELSE token END
    FROM (
        SELECT p.*, m.merged, min(m.merged::BIGINT * 4294967296 + pos) OVER (PARTITION BY word) AS best
        FROM (
            SELECT word, pos, token, lead(token) OVER w AS following, lag(pos) OVER w AS previous
            FROM pieces WHERE token IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY pos)
        ) p
        LEFT JOIN merges m ON p.token = m.first AND p.following = m.second
    )
    WHERE best IS NOT NULL
)
SELECT word, list(token ORDER BY pos) AS tokens FROM pieces WHERE token IS NOT NULL GROUP BY word
"""

#: The same for long words, which would need a round for nearly every byte.  Where no longer token of
#: lower rank starts or ends with the merged one, nothing can come between a pair and its repeats in
#: the word, so these are contracted in the same round; of overlapping ones, every other.
CONTRACT_LONG = """
WITH RECURSIVE pieces(word, pos, token) USING KEY (word, pos) AS (
    SELECT word, pos, token FROM letters
  UNION ALL
    SELECT word, pos,
        CASE WHEN lag(contracts) OVER (PARTITION BY word ORDER BY pos) THEN NULL WHEN contracts THEN merged ELSE token END
    FROM (
        SELECT *, coalesce(merged = least_rank, false)
            AND (pos = first_pos OR (repeats AND (turn - last_other) % 2 = 1)) AS contracts
        FROM (
            SELECT *,
                min(CASE WHEN merged = least_rank THEN pos END) OVER (PARTITION BY word) AS first_pos,
                coalesce(max(CASE WHEN merged IS DISTINCT FROM least_rank THEN turn END)
                    OVER (PARTITION BY word ORDER BY pos), 0) AS last_other
            FROM (
                SELECT p.*, m.merged, m.repeats, min(m.merged) OVER (PARTITION BY word) AS least_rank
                FROM (
                    SELECT word, pos, token, lead(token) OVER w AS following, row_number() OVER w AS turn
                    FROM pieces WHERE token IS NOT NULL WINDOW w AS (PARTITION BY word ORDER BY pos)
                ) p
                LEFT JOIN merges m ON p.token = m.first AND p.following = m.second
            )
            WHERE least_rank IS NOT NULL
        )
    )
)
SELECT word, list(token ORDER BY pos) AS tokens FROM pieces WHERE token IS NOT NULL GROUP BY word
"""

#: Bytes from which a word counts as long.
LONG_WORD = 64

DECODE = """
SELECT row, string_agg(v.bytes, '' ORDER BY place) AS bytes
FROM ids JOIN vocabulary v ON ids.token = v.token
GROUP BY row
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that together are a token.

    ``repeats``: no token of lower rank starts or ends with the merged one.
    """
    first, second, merged, extended = [], [], [], set()
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
            if a is not None and b is not None:
                first.append(a)
                second.append(b)
                merged.append(rank)
                extended.update(x for x in (a, b) if x > rank)
    return pa.table(
        {
            "first": pa.array(first, pa.int32()),
            "second": pa.array(second, pa.int32()),
            "merged": pa.array(merged, pa.int32()),
            "repeats": pa.array([x not in extended for x in merged]),
        }
    )


class RecursiveBpe:
    """A rank file loaded into DuckDB, with the words contracted so far."""

    def __init__(self, path: str, split: str = SPLIT, remembered: int = REMEMBERED):
        ranks = read_ranks(path)
        self.split = regex.compile(split)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.parts = PartCache(self._encode_parts, remembered)
        # One thread and little memory: the task has one core, and the query works on small batches.
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "256MB"})
        tokens = pa.table(
            {
                "token": pa.array(list(ranks.values()), pa.int32()),
                "bytes": pa.array([token.decode("latin-1") for token in ranks]),  # a character for each byte
            }
        )
        for name, table in (("merges", merge_table(ranks)), ("vocabulary", tokens)):
            self.db.register("rows", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM rows")
            self.db.unregister("rows")

    def _contract(self, words: list[bytes], query: str) -> list[bytes]:
        """The ids of each word, as little-endian integers of 32 bits."""
        lengths = np.array([len(word) for word in words], np.int64)
        ends = np.cumsum(lengths)
        letters = pa.table(
            {
                "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
                "pos": (np.arange(ends[-1]) - np.repeat(ends - lengths, lengths)).astype(np.int32),
                "token": self.of_byte[np.frombuffer(b"".join(words), np.uint8)],
            }
        )
        self.db.register("letters", letters)
        found = self.db.sql(query).to_arrow_table()
        self.db.unregister("letters")
        tokens = found["tokens"].combine_chunks()
        values, bounds = tokens.values.to_numpy().astype("<i4").tobytes(), tokens.offsets.to_numpy() * 4
        ids = [b""] * len(words)
        for word, a, b in zip(found["word"].to_pylist(), bounds, bounds[1:]):
            ids[word] = values[a:b]
        return ids

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Ids of each run of words, many at a time.  A word that was a run of its own before is known."""
        words = [self.split.findall(part) for part in parts]
        ids = {word: self.parts.value(word[1:]) if word[0] == " " else None for run in words for word in run}
        unknown = {word.encode(): word for word, known in ids.items() if known is None}
        distinct = sorted(unknown, key=len)
        batch, size = [], 0
        for i, word in enumerate(distinct):
            batch.append(word)
            size += len(word)
            turns_long = i + 1 < len(distinct) and len(word) < LONG_WORD <= len(distinct[i + 1])
            if size >= BYTES_AT_ONCE or turns_long or i + 1 == len(distinct):
                contracted = self._contract(batch, CONTRACT if len(word) < LONG_WORD else CONTRACT_LONG)
                ids.update(zip(map(unknown.__getitem__, batch), contracted))
                batch, size = [], 0
        return [b"".join(map(ids.__getitem__, run)) for run in words]

    def encode(self, batch: list[str]) -> list[bytes]:
        """Ids of every text, as little-endian integers of 32 bits."""
        firsts, runs, ids = self.parts.look_up(batch)
        return [first + b"".join(map(ids.__getitem__, run)) for first, run in zip(firsts, runs)]

    def decode(self, tokens: pa.ListArray) -> list[bytes]:
        """The bytes of each list of ids; an id outside the vocabulary is an error."""
        bounds = tokens.offsets.to_numpy()
        lengths = np.diff(bounds)
        ids = tokens.values.to_numpy()[bounds[0] : bounds[-1]]
        if len(ids) and not (0 <= ids.min() and ids.max() < self.db.table("vocabulary").shape[0]):
            raise ValueError("token id outside the vocabulary")
        rows = np.repeat(np.arange(len(tokens), dtype=np.int32), lengths)
        self.db.register("ids", pa.table({"row": rows, "place": np.arange(len(ids)), "token": ids}))
        found = self.db.execute(DECODE).fetchall()
        self.db.unregister("ids")
        decoded = [b""] * len(tokens)
        for row, text in found:
            decoded[row] = text.encode("latin-1")
        return decoded


@lru_cache(maxsize=1)
def _bpe(path: str, split: str) -> RecursiveBpe:
    return RecursiveBpe(path, split)


def encode_texts(docs: DataFrame, ranks: str, split: str = SPLIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Encode every whole text by the rank file ``ranks``, without special tokens.

    Returns the id column and ``tokens``, a list of ids.  A null text is an empty
    one and has no ids.  Null and repeated ids keep their rows; other columns are
    not carried, so their names cannot clash.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks, split)
        for batch in slices(batches):
            ids = bpe.encode(texts(batch.column(1)))
            bounds = np.cumsum([0, *(len(x) // 4 for x in ids)])
            tokens = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), tokens], names=["id", "tokens"])

    schema = T.StructType([rows.schema["id"], T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_tokens(encoded: DataFrame, ranks: str, split: str = SPLIT) -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``tokens`` stand for.

    Null and empty lists decode to no bytes.  Bytes need not be whole characters.
    """
    encoded = encoded.drop("decoded")
    place = encoded.columns.index("tokens")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks, split)
        for batch in slices(batches, 1 << 20):
            decoded = bpe.decode(batch.column(place))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], names=[*batch.schema.names, "decoded"]
            )

    return encoded.mapInArrow(decode, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))
