"""Personal data: found by pattern, together with the terms that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their
form.  Words in the same text can reveal them too: if "Quintessa" stands in document
after document with one address and hardly anywhere else, masking the address alone
hides nothing.  How much a term reveals of an entity is measured on the corpus:

    disclosure = PMI(term; entity) / IC(entity)
    PMI = log(N * n(term, entity) / (n(term) * n(entity))),  IC = log(N / n(entity))

with n counting documents.  It is 1 if the term only occurs with the entity and 0 if
they are independent.  Terms above a threshold are generalised to their kind, those
above a higher one are removed, wherever they stand in a text that holds the entity.

Most addresses and numbers occur once, which says nothing about the words beside them.
So the same is measured for what an entity belongs to: the mail domain, the network, the
card's issuer, the block of phone numbers, and its kind.  A name that only occurs in
texts with some e-mail address is masked there, though each address is another one.
Everything is made of DataFrame functions.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of personal data in the order in which they are listed, and their patterns.  Possessive
#: quantifiers and the conditions on what comes before keep the search linear on any text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){15,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = r"(?<!\p{L})\p{L}[\p{L}\p{M}]{2,}+"


@dataclass(frozen=True)
class Disclosure:
    """When a term counts as revealing an entity."""

    #: Different texts in which term and entity must have been seen together; near copies count once.
    least_contexts: int = 3
    generalise_from: float = 0.6
    remove_from: float = 0.9


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though used many times."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column, size: int = 256) -> Column:
    """A filled array in pieces.  Results that grow by appending are built for each piece and then put
    together, so that the time does not grow with the square of their number."""
    return F.transform(F.sequence(F.lit(0), F.size(values) - 1, F.lit(size)), lambda i: F.slice(values, i + 1, F.lit(size)))


def find_all(text: Column, pattern: str | Column) -> Column:
    """All matches from the left, without overlap: an array of ``start``, ``end`` and ``value``.

    Positions count characters from 0; the end is exclusive.
    """
    spans = "array<struct<start:int,end:int,value:string>>"

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def place_block(done: Column, block: Column) -> Column:
        begun = F.struct(done["at"].alias("at"), F.array().cast(spans).alias("found"))
        return _let(F.aggregate(block, begun, place), lambda placed: F.struct(
            placed["at"].alias("at"), F.concat(done["found"], F.array(placed["found"])).alias("found")))

    def positions(matches: Column) -> Column:
        # The lengths of all that lies before a match add up to its start.
        steps = _let(F.split(text, pattern, -1), lambda between: F.zip_with(
            F.slice(between, 1, F.size(matches)), matches,
            lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))))
        begun = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("found"))
        placed = _let(steps, lambda filled: F.aggregate(_blocks(filled), begun, place_block, lambda done: F.flatten(done["found"])))
        return F.when(F.size(matches) > 0, placed).otherwise(F.array().cast(spans))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), positions)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check."""

    def total(digits: Column) -> Column:
        places = F.transform(
            F.sequence(F.lit(1), F.length(digits)),
            lambda i: _let(
                F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
                lambda n: n - F.when(n > 9, 9).otherwise(0),
            ),
        )
        return F.aggregate(places, F.lit(0), lambda a, b: a + b)

    return _let(F.reverse(_digits(value)), total) % 10 == 0


_BYTE = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_VALID = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$"),
    "card": lambda value: F.when(F.length(_digits(value)).between(16, 19), _luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def _of_kind(text: Column, kind: str) -> Column:
    valid = F.filter(find_all(text, PATTERNS[kind]), lambda span: _VALID[kind](span["value"]))
    fields = ("start", "end", "value")
    return F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), *(s[name].alias(name) for name in fields)))


def personal_data(text: Column) -> Column:
    """Spans of personal data in a whole text, by kind and then by place.

    An array of ``kind``, ``start``, ``end`` and ``value``.  Matches that are no valid
    address or number are dropped.  A null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*(_of_kind(text, kind) for kind in PATTERNS))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _plain_ip(value: Column) -> Column:
    """Without leading zeros."""
    return F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", "")


#: What a value is, written in one way, and the group it belongs to.
_GROUPS = {
    "email": lambda value: (F.lower(value), F.substring_index(F.lower(value), "@", -1)),
    "ip": lambda value: (_plain_ip(value), F.substring_index(_plain_ip(value), ".", 3)),
    "card": lambda value: (_digits(value), F.substring(_digits(value), 1, 6)),
    "phone": lambda value: (_digits(value), F.regexp_replace(_digits(value), ".{4}$", "")),
}


def _entities(spans: Column) -> Column:
    """Numbers for the different entities among the spans, for their groups and for their kinds."""

    def of_kind(kind: str) -> Column:
        def numbers(span: Column) -> Column:
            value, group = _GROUPS[kind](span["value"])
            return F.array(
                F.xxhash64(F.lit(kind), F.lit("value"), value),
                F.xxhash64(F.lit(kind), F.lit("group"), group),
                F.xxhash64(F.lit(kind)),
            )

        return F.flatten(F.transform(F.filter(spans, lambda span: span["kind"] == kind), numbers))

    return F.array_distinct(F.concat(*(of_kind(kind) for kind in _GROUPS)))


def _sketch(words: Column) -> Column:
    """Eight numbers for a text, given its words in order.

    Near copies almost always have one of them in common, texts that merely share a
    sentence hardly ever: each stands for the smallest hashes, in two orders, of all
    runs of three words.
    """
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - 3, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    order = random.Random(1)
    keys = [order.getrandbits(63) for _ in range(16)]

    def smallest(hashes: Column, key: int) -> Column:
        return F.array_min(F.transform(hashes, lambda value: value.bitwiseXOR(F.lit(key))))

    return _let(runs, lambda hashes: F.array(
        *(F.xxhash64(F.lit(i), smallest(hashes, keys[i]), smallest(hashes, keys[i + 8])) for i in range(8))
    ))


def _sources(found: DataFrame) -> DataFrame:
    """For each ``row``, its ``source``: the same number for near copies of one text."""
    marks = found.select("row", F.explode("sketch").alias("mark"))
    first = marks.groupBy("mark").agg(F.min("row").alias("source"))
    return marks.join(first, "mark").groupBy("row").agg(F.min("source").alias("source"))


def revealing_terms(rows: DataFrame, rules: Disclosure = Disclosure()) -> DataFrame:
    """Terms that reveal the personal data in their text: ``id``, ``text_hash`` and the ``terms`` of that text.

    ``rows`` has ``id``, ``text``, ``text_hash`` and ``spans``.  Each term has ``start``,
    ``end`` and ``removed``: whether it reveals so much that it has to go.  The terms of
    all whole texts are counted.
    """
    # Of personal data, only e-mail addresses have words in them.
    words = F.regexp_extract_all(F.regexp_replace("text", PATTERNS["email"], " "), F.lit(TERM), F.lit(0))
    found = (
        rows.where(F.size("spans") > 0)
        .select("id", "text", "text_hash", "spans", _entities(F.col("spans")).alias("entities"), words.alias("words"))
        .select(
            "id", "text", "text_hash", "spans", "entities", F.array_distinct("words").alias("words"),
            _sketch(F.col("words")).alias("sketch"), F.monotonically_increasing_id().alias("row"),
        )
        .checkpoint()
    )
    total = F.log(F.lit(float(max(1, rows.count()))))
    vocabulary = found.select(F.explode("words").alias("word")).agg(F.approx_count_distinct(F.lower("word"))).first()[0]

    # What was not seen in enough texts cannot be seen together in enough of them.
    held = found.select("row", F.explode("entities").alias("entity"))
    sourced = held.join(_sources(found), "row")
    entities = sourced.groupBy("entity").agg(
        F.count(F.lit(1)).alias("with_entity"), F.count_distinct("source").alias("contexts")
    )
    entities = entities.where(F.col("contexts") >= rules.least_contexts).drop("contexts")
    terms = rows.select(
        F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term")
    )
    terms = terms.groupBy("term").agg(F.count(F.lit(1)).alias("with_term"))
    terms = terms.where(F.col("with_term") >= rules.least_contexts)

    information = total - F.log("with_entity")
    said = found.select("row", F.explode(F.array_distinct(F.transform("words", F.lower))).alias("term"))
    pairs = (
        said.join(terms, "term")
        .join(sourced.join(entities, "entity"), "row")
        # More frequent terms stay below the threshold even if they occur with every mention of the entity.
        .where(F.log("with_term") <= total - rules.generalise_from * information + 1e-9)
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.count(F.lit(1)).alias("together"), F.count_distinct("source").alias("contexts"))
        .where(F.col("contexts") >= rules.least_contexts)
    )
    surprise = total + F.log("together") - F.log("with_term") - F.log("with_entity")
    # How unlikely the term is to be found with the entity so often by chance, as a logarithm.  For
    # each entity, fewer than one of all terms may get that far.
    apart = F.col("with_term") / F.col("together") - 1
    expected_apart = F.log1p(-F.exp(-information))
    unlikely = F.col("contexts") * (
        surprise + F.when(apart > 0, apart * (F.log(apart / (apart + 1)) - expected_apart)).otherwise(0.0)
    )
    revealing = pairs.where((information > 0) & (unlikely >= math.log(max(1, vocabulary)))).select(
        "entity", "term", (surprise / information).alias("disclosure")
    )
    revealing = revealing.where(F.col("disclosure") >= rules.generalise_from)
    written = found.select("row", F.explode("words").alias("word")).withColumn("term", F.lower("word"))
    hits = written.join(revealing, "term").join(held, ["row", "entity"]).groupBy("row", "word")
    hits = hits.agg((F.max("disclosure") >= rules.remove_from).alias("removed"))
    # The different words of one text, as they are written there.
    hits = hits.groupBy("row").agg(F.collect_list(F.struct("word", "removed")).alias("hits"))
    terms = _places(F.col("text"), F.col("spans"), F.col("hits")).alias("terms")
    return found.drop("words").join(hits, "row").select("id", "text_hash", terms).dropDuplicates(["id", "text_hash"])


def _places(text: Column, spans: Column, words: Column) -> Column:
    """Every place of the words in the text outside the spans: ``start``, ``end`` and ``removed``."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words["word"], "|"), F.lit(r")(?![\p{L}\p{M}])"))
    clear = F.filter(
        find_all(text, pattern),
        lambda place: ~F.exists(spans, lambda span: (span["start"] < place["end"]) & (span["end"] > place["start"])),
    )
    removed = F.map_from_entries(words)
    return F.transform(clear, lambda place: F.struct(
        place["start"].alias("start"), place["end"].alias("end"), removed[place["value"]].alias("removed")
    ))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       rules: Disclosure = Disclosure()) -> DataFrame:
    """Personal data and revealing terms of every whole text.

    Returns ``row`` (the document as it was, in a struct, so that no names clash),
    ``id``, ``text`` (empty for a null), ``spans`` (see :func:`personal_data`) and
    ``terms`` (``start``, ``end``, ``removed``; null if there are none).  Null and
    repeated ids keep their rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"),
        personal_data(text).alias("spans"),
    )
    terms = revealing_terms(rows, rules).select(F.col("id").alias("of_id"), F.col("text_hash").alias("of_text"), "terms")
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_text"))
    return rows.join(terms, same, "left").select("row", "id", "text", "spans", "terms")


def masked(text: Column, spans: Column, terms: Column) -> Column:
    """The text with personal data replaced by its kind, and revealing terms generalised or removed.

    Of overlapping spans, the first gives its kind.
    """
    none = F.array().cast("array<struct<start:int,end:int,label:string>>")
    marks = F.concat(
        F.transform(
            spans,
            lambda s: F.struct(
                s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("label")
            ),
        ),
        F.coalesce(
            F.transform(
                terms,
                lambda s: F.struct(
                    s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"),
                    F.when(s["removed"], "").otherwise("[TERM]").alias("label"),
                ),
            ),
            none,
        ),
    )
    def begin(at: Column) -> Column:
        return F.struct(at.alias("at"), F.array().cast("array<string>").alias("parts"))

    def mask_block(done: Column, block: Column) -> Column:
        # Characters are counted from the start of the block's own stretch of text, not of the whole text.
        first = done["at"]
        last = F.greatest(first, F.array_max(F.transform(block, lambda mark: mark["end"])))

        def mask(stretch: Column) -> Column:
            def step(so_far: Column, mark: Column) -> Column:
                before = F.substring(stretch, so_far["at"] - first + 1, mark["start"] - so_far["at"])
                parts = F.when(
                    mark["start"] >= so_far["at"], F.concat(so_far["parts"], F.array(before, mark["label"]))
                ).otherwise(so_far["parts"])
                return F.struct(F.greatest(so_far["at"], mark["end"]).alias("at"), parts.alias("parts"))

            return F.aggregate(block, begin(first), step)

        return _let(_let(F.substring(text, first + 1, last - first), mask), lambda masked: F.struct(
            masked["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(masked["parts"], ""))).alias("parts")))

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    clean = _let(F.sort_array(marks), lambda ordered: F.aggregate(_blocks(ordered), begin(F.lit(0)), mask_block, finish))
    return F.when(F.size(marks) > 0, clean).otherwise(text)


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             rules: Disclosure = Disclosure()) -> DataFrame:
    """All documents with personal data and revealing terms masked in their texts; other columns stay.

    A null text stays null.
    """
    found = find_personal_data(docs, id_col, text_col, rules)
    clean = F.when(F.col(f"row.{text_col}").isNotNull(), masked(F.col("text"), F.col("spans"), F.col("terms")))
    return found.withColumn("row", F.col("row").withField(text_col, clean)).select("row.*")
