"""Near-duplicates, personal data, quality and toxicity on small rows made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forkyard.llm import quality_model, quality_rules, sanitise, simhash, toxicity
from forkyard.llm.components import connected_components

WORDS = "the of and to in is that for was river stone music garden winter paper bridge silver market".split()


def _prose(seed, size=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) for _ in range(size))


def _docs(spark, texts):
    rows = [(i, text, "en", "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string")


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {tuple(r) for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {(i, 0) for i in range(1, 41)} | {(101, 100)}


@pytest.mark.parametrize("chunk", [8192, 16])
def test_links_connect_all_close_fingerprints(spark, chunk):
    rng = random.Random(2)
    marks = {rng.getrandbits(64) for _ in range(60)}
    for _ in range(240):  # chains of near fingerprints, some just too far apart
        mark = rng.choice(sorted(marks))
        for bit in rng.sample(range(64), rng.randint(1, 6)):
            mark ^= 1 << bit
        marks.add(mark)
    marks = np.array(sorted(marks), np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 4
    group = np.arange(len(marks))
    while (group != (new := np.array([group[row].min() for row in near]))).any():
        group = new
    rows = spark.createDataFrame([(int(x),) for x in marks.view(np.int64)], "fingerprint long")
    linked = {r.node: r.component for r in connected_components(simhash.near_links(rows, chunk=chunk)).collect()}
    found = [linked.get(int(x), int(x)) for x in marks.view(np.int64)]
    assert len(set(zip(found, group.tolist()))) == len(set(found)) == len(set(group.tolist()))


def test_copies_share_a_group(spark):
    text = _prose(1, 400)
    docs = _docs(spark, [text, _prose(2, 400), text + " end", None, "", "One", "one"])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 3, 4: 3, 5: 5, 6: 5}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_personal_data_and_revealing_terms(spark):
    # Made-up people and numbers.
    lines = [f"{_prose(i, 12)} Quintessa writes from q.tessa@mail.example.com for {_prose(i + 50, 12)}" for i in range(5)]
    lines += [_prose(i + 100, 20) for i in range(30)]
    lines += ["card 4111 1111 1111 1111, not 4111111111111112, at 10.0.0.255 or 10.0.0.256, +1 (212) 555-0100", None, ""]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(_docs(spark, lines)).collect()}
    assert all("@" not in clean[i] and "Quintessa" not in clean[i] and "[EMAIL]" in clean[i] for i in range(5))
    assert all(clean[i] == lines[i] for i in range(5, 35))
    assert clean[35] == "card [CARD], not 4111111111111112, at [IP] or 10.0.0.256, [PHONE]"
    assert clean[36] is None and clean[37] == ""


def test_revealing_terms_are_masked_in_the_whole_text(spark):
    # A made-up person, named at the start and at the end, far from the address.
    lines = [
        f"Quintessa {_prose(i, 60)} q.tessa@mail.example.com {_prose(i + 50, 60)} QUINTESSA. {_prose(i + 70, 9)}" for i in range(5)
    ]
    page = _prose(200, 40) + " Marbleton " + _prose(201, 40) + " m@other.example.com"
    lines += [page, page + " stone", page + " river", page + " music"]  # copies of one text prove nothing
    lines += [_prose(i + 100, 20) for i in range(30)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(_docs(spark, lines)).collect()}
    assert all("quintessa" not in clean[i].lower() and clean[i].count("[EMAIL]") == 1 for i in range(5))
    assert all(clean[i] == lines[i].replace("m@other.example.com", "[EMAIL]") for i in range(5, 9))
    assert all(clean[i] == lines[i] for i in range(9, 39))


def test_terms_can_reveal_entities_that_occur_once(spark):
    # Made-up people and numbers; no address occurs twice, and one number is written in five ways.
    lines = [f"{_prose(i, 30)} Marbleton {_prose(i + 50, 30)} clerk{i}@marble.example.com" for i in range(5)]
    phones = ["+1 (212) 555-0100", "+1 212 555 0100", "+12125550100", "+1-212-555-0100", "+1.212.555.0100"]
    lines += [f"{_prose(i + 200, 30)} Quintessa {_prose(i + 250, 30)} {phone}" for i, phone in enumerate(phones)]
    lines += [f"{_prose(i + 300, 30)} Ferrowick {_prose(i + 350, 30)} f{i}@host{i}.example.org" for i in range(5)]
    lines += [_prose(i + 100, 20) for i in range(60)]
    clean = {r.doc_id: r.text for r in sanitise.sanitise(_docs(spark, lines)).collect()}
    names = ("Marbleton", "Quintessa", "Ferrowick")
    assert not [i for i in range(15) if names[i // 5] in clean[i]]
    assert all(clean[i] == lines[i] for i in range(15, 75))


def test_patterns_match_plain_ones(spark):
    plain = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "b.", "@", "1", "_", "-", " ", "é", "c@d.ee", "😀"]) for _ in range(25)) for _ in range(500)]
    texts += ["a" * 50_000, "a@b" + ".c" * 20_000]
    rows = _docs(spark, texts).select("text", sanitise.find_all(F.col("text"), sanitise.PATTERNS["email"]).alias("found"))
    for r in rows.collect():
        assert [(s.start, s.end) for s in r.found] == [m.span() for m in re.finditer(plain, r.text)]


def test_quality_rules_keep_prose(spark):
    good = [_prose(i, 200) for i in range(30)]
    bad = ["", None, "short text", "again and again " * 60, " ".join(f"w{i}%%% ###" for i in range(200))]
    judged = {r.doc_id: r.quality for r in quality_rules.judge(_docs(spark, good + bad)).collect()}
    assert all(judged[i].kept for i in range(30)) and not any(judged[i].kept for i in range(30, 35))
    assert judged[33].n_repeat_words == 180 and judged[33].base_failed
    kept = quality_rules.keep_good(_docs(spark, good + bad))
    assert kept.columns == ["doc_id", "text", "lang", "quality"] and kept.count() == 30
    assert quality_rules.keep_good(_docs(spark, good).limit(0)).count() == 0


def test_weak_labels_separate_junk(spark):
    good = [_prose(i, 150) for i in range(60)]
    junk = [" ".join(f"{w}%%%" for w in _prose(i, 80).split()) for i in range(10)]
    junk += [" ".join(w for w in _prose(i, 12).upper().split() for _ in range(12)) for i in range(10)]
    docs = _docs(spark, good + junk + [None, ""])
    scores = {r.doc_id: r.quality_score for r in quality_model.score_quality(docs, quality_model.fit_quality_model(docs)).collect()}
    assert min(scores[i] for i in range(60)) > 0.5 > max(scores[i] for i in range(60, 80)) and len(scores) == 82


def test_toxic_words_are_found_in_new_documents(spark):
    # "blorgish" and "snarfy" stand for insults.
    def text(i, toxic):
        return _prose(i, 60) + (f" {('blorgish', 'Snarfy!')[i % 2]} " if toxic else " ") + _prose(i + 1000, 60)

    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(150)]
    known = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_on(known.where("doc_id < 100"))
    new = known.where("doc_id >= 100").unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0)], known.schema))
    for r in toxicity.score_documents(new, model).join(new, "doc_id").collect():
        assert (r.score > 0.5) == (r.toxic == 1)
        assert all(re.search("blorgish|Snarfy", r.text[s.start : s.end]) for s in r.spans) and bool(r.spans) == bool(r.toxic)


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    model = toxicity.ToxicModel(np.zeros(1), -0.5, np.array([[0.0, -1.0], [0.0, 0.7]]))
    scores = [rng.normal(size=n) for n in (4, 0, 1, 6)]
    for x, found in zip(scores, toxicity.toxic_words(scores, model)):
        total, toxic = 0.0, np.zeros(len(x))
        for number in range(1 << len(x)):
            labels = [number >> i & 1 for i in range(len(x))]
            steps = sum(model.transition[a, b] for a, b in zip(labels, labels[1:]))
            weight = np.exp(np.dot(labels, x) + steps + (model.start if labels and labels[0] else 0))
            total, toxic = total + weight, toxic + weight * np.array(labels)
        assert np.allclose(found, toxic / total)
