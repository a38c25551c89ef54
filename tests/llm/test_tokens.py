"""Token counts, token files, packing and byte-level BPE against the libraries, on small rows with odd ones among them."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forkyard.llm import byte_bpe, packing, token_counts, token_files
from forkyard.sources.tables import new_work_folder

# Made-up texts.
TEXTS = [None, "", " ", "one  two\n\n three ", "<|endoftext|> x", "a" * 3000, "don't stop, l'été 12 ½", "same", "same",
         "  lead", "trail  ", "a b ​c", "word " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(7, "again", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def ids(tokenizer):
    library = Tokenizer.from_file(tokenizer)
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_counts(docs, tokenizer, ids):
    counted = sorted(tuple(r) for r in token_counts.count_tokens(docs.where("doc_id is not null"), tokenizer).collect())
    rows = docs.where("doc_id is not null").collect()
    assert counted == sorted((r.doc_id, len((r.text or "").encode()), len(ids(r.text))) for r in rows)
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_files_hold_all_documents_in_order(spark, docs, tokenizer, ids):
    folder = new_work_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, tokenizer)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [(r.doc_id, r.tokens) for r in found] == [(r.doc_id, ids(r.text) + [2]) for r in rows]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()


def test_packing_places_every_token_once(docs, tokenizer, ids):
    placed = packing.pack(packing.tokenised_pieces(docs, tokenizer).checkpoint()).collect()
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
        assert sum(n for _, n in places) <= 1024
    want = sum(len(ids(r.text)) + 1 for r in docs.collect())
    assert sum(r.length for r in placed) == want
    long = sorted((r.start, r.length, r.ids_crc32) for r in placed if r.doc_id == TEXTS.index("word " * 3000))
    tokens = np.array(ids("word " * 3000) + [2], "<u4")
    assert [c for *_, c in long] == [zlib.crc32(tokens[a : a + n].tobytes()) for a, n, _ in long]
    assert packing.pack(packing.tokenised_pieces(docs.limit(0), tokenizer).checkpoint()).count() == 0


def _fewest(lengths, capacity):
    """The fewest sequences, by trying every filling around the largest piece."""
    if not lengths:
        return 0
    largest, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for n in range(len(rest) + 1):
        for chosen in combinations(range(len(rest)), n):
            if largest + sum(rest[i] for i in chosen) <= capacity:
                best = min(best, 1 + _fewest([x for i, x in enumerate(rest) if i not in chosen], capacity))
    return best


def test_search_finds_the_fewest_sequences():
    rng = random.Random(1)
    for _ in range(40):
        lengths = sorted((rng.randint(1, 20) for _ in range(7)), reverse=True)
        counts = np.bincount(lengths, minlength=21)
        plan = packing.plan_sequences(counts)
        assert sum(times for times, _ in plan) == _fewest(lengths, 20)
        used = np.zeros(21, int)
        for times, filling in plan:
            assert sum(n * each for n, each in filling) <= 20
            for n, each in filling:
                used[n] += times * each
        assert (used == counts).all()


def test_recursive_bpe_equals_library_and_decodes(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs.withColumn("doc_id", F.xxhash64("doc_id", "text")), path)
    found = {r.doc_id: r for r in byte_bpe.decode_tokens(encoded, path).collect()}
    for r in docs.withColumn("key", F.xxhash64("doc_id", "text")).collect():
        assert found[r.key].tokens == library.encode_ordinary(r.text or "")
        assert bytes(found[r.key].decoded) == (r.text or "").encode()
