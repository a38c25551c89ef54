"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit for each bit of a 64-bit hash: the value that
most of its word shingles have there.  Texts that share most shingles differ in few
bits.  Finding all fingerprints within a few bits of each other takes three steps:

* Fingerprints are gathered by the values of some of their bits.  With the 64 bits
  cut into blocks, two that differ in at most d bits agree on all blocks but d.
* In each such bucket the distances of every fingerprint to many fixed reference
  fingerprints, the pivots, are tabled.  By the triangle inequality, two whose
  distances to any pivot differ by more than d are further apart than d.
* The pairs that are left are verified on the fingerprints themselves.

A bucket hands on its groups of linked fingerprints, not its pairs, so that very
many near copies cost as many rows as there are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkyard.llm.arrow import slices, texts
from forkyard.llm.components import connected_components

#: ASCII capitals to small letters; any other byte stays.
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Pivots: 24 reference fingerprints with evenly spread bits.
PIVOTS = np.array([xxhash.xxh64_intdigest(f"pivot {i}", 0) for i in range(24)], np.uint64)

#: Blocks into which the 64 bits are cut.  More blocks make smaller buckets but more of them:
#: 6 suit up to some hundred million documents, 8 some hundred billion.
BLOCKS = 6

#: Fingerprints compared in one go; larger buckets are compared chunk by chunk.
CHUNK = 8192


def fingerprint(text: str, words: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text of fewer
    words is one shingle; one without words has fingerprint 0.
    """
    found = text.encode().translate(_LOWER).split()
    if not found:
        return 0
    lengths = np.fromiter(map(len, found), np.int64, len(found)) + 1
    ends = np.cumsum(lengths)
    first = np.concatenate([[0], ends[:-1]])[: max(1, len(found) - words + 1)]
    last = ends[min(words, len(found)) - 1 :] - 1
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(first.tolist(), last.tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``fingerprint``, a 64-bit pattern held in a signed long, of every whole text.

    A null text is an empty one.  Other columns are not carried.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = np.array([fingerprint(text, words) for text in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], names=["id", "fingerprint"]
            )

    schema = T.StructType([rows.schema["id"], T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(mark, schema).withColumnRenamed("id", id_col)


def linked_groups(bucket: np.ndarray, marks: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, one that stands for all that it is linked to in its bucket, directly or through others.

    Rows of a bucket lie together.  They are ordered by their distance to the first
    pivot and compared with the next one, the one after it and so on.  A row leaves
    once a partner is too far from it in that distance, as all later ones are further.
    """
    table = np.bitwise_count(marks[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((marks, table[:, 0], bucket))
    bucket, marks, table = bucket[order], marks[order], table[order]
    group = np.arange(len(order))
    rows, step = np.arange(len(order)), 0
    while len(rows):
        step += 1
        rows = rows[rows + step < len(order)]
        other = rows + step
        near = (bucket[rows] == bucket[other]) & (table[other, 0] - table[rows, 0] <= distance)
        rows, other = rows[near], other[near]
        apart = group[rows] != group[other]
        a, b = rows[apart], other[apart]
        close = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= distance
        a, b = a[close], b[close]
        linked = np.bitwise_count(marks[a] ^ marks[b]) <= distance
        a, b = a[linked], b[linked]
        while len(a):  # join the groups of linked rows, the later to the earlier
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            np.minimum.at(group, high, low)
            while (group != group[group]).any():
                group = group[group]
            still = group[a] != group[b]
            a, b = a[still], b[still]
    result = np.empty_like(marks)
    result[order] = marks[group]
    return result


def near_links(marks: DataFrame, distance: int = 4, blocks: int = BLOCKS, chunk: int = CHUNK) -> DataFrame:
    """Links (``fingerprint``, ``linked``) that connect all fingerprints within ``distance`` bits of each other.

    ``marks`` has a row for each different ``fingerprint``.  Every pair within the
    distance ends up connected, though mostly through others.
    A bucket of more than ``chunk`` rows is split at random, and each two of its parts
    are compared in a task of their own, so no task grows with the largest bucket.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    if not 0 <= distance < blocks:
        raise ValueError("the distance must be smaller than the number of blocks")
    same = [sum(kept) for kept in combinations(masks, blocks - distance)]
    same = [mask - (1 << 64) if mask >> 63 else mask for mask in same]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(same)))
    rows = marks.select("fingerprint", F.explode(keys).alias("bucket"))

    sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / chunk).cast("int")
    part = F.pmod(F.xxhash64("fingerprint", "bucket"), F.col("parts")).cast("int")
    rows = rows.join(sizes.select("bucket", parts.alias("parts")), "bucket").withColumn("part", part)
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pair = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    rows = rows.withColumn("other", others).select(pair.alias("bucket"), "fingerprint")
    rows = rows.repartition("bucket").sortWithinPartitions("bucket")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(found: pd.DataFrame) -> pd.DataFrame:
            marks = found["fingerprint"].to_numpy()
            linked = linked_groups(found["bucket"].to_numpy(), marks.view(np.uint64), distance).view(np.int64)
            return pd.DataFrame({"fingerprint": marks, "linked": linked})[linked != marks]

        kept = None  # the last bucket of a batch may go on in the next
        for batch in batches:
            batch = batch if kept is None else pd.concat([kept, batch])
            last = batch["bucket"].to_numpy() == batch["bucket"].iat[-1] if len(batch) else np.zeros(0, bool)
            kept = batch[last]
            yield links(batch[~last])
        if kept is not None:
            yield links(kept)

    return rows.mapInPandas(link, "fingerprint long, linked long").distinct()


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", blocks: int = BLOCKS) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents.

    Two documents are linked if their fingerprints differ in at most ``distance``
    bits.  Returns the id column (a whole number), ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any other.  A row
    with a null id keeps its fingerprint but is no part of a group: its
    ``component_id`` is null.  Repeated ids keep their rows.  Other columns are not
    carried.  An empty table gives an empty result.
    """
    marks = fingerprints(docs, words, id_col, text_col).withColumnRenamed(id_col, "id").checkpoint()
    groups = marks.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("smallest")).checkpoint()
    components = connected_components(near_links(groups.select("fingerprint"), distance, blocks))
    members = groups.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    members = members.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(members, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
