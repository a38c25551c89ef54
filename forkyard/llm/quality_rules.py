"""Quality rules: counts per document, and distance from how its languages look.

Each text gives two histograms: how many of its characters are of each class, and
how often each of a language's most common words occurs.  The corpus itself gives
the references: the same histograms summed over all documents of each language.  A
document whose Jensen-Shannon distance even from the closest language is large is
not running text.  Everything is a DataFrame expression; no shuffle carries texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"

#: The most common words of the languages that documents are compared with.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from".split(),
    "de": "der die und in den von zu das mit sich des für auf ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec".split(),
    "es": "de la que el en y los se del las un por con una no su para es al lo".split(),
}
_WORDS = sorted({word for words in COMMON_WORDS.values() for word in words})

#: Classes of characters within words; all others, mostly small letters, form one more.
CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{Nd}",
    "sentence marks": r"[.,;:?!'\"()-]",
    "symbols": r"[#*$%&|<>]",
}


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules; the defaults suit web text."""

    min_words: int = 50
    #: Largest share of words in three-word windows that the text repeats, in percent.
    max_repeated: int = 50
    #: Shorter documents are not held against the character references.
    characters_from: int = 50
    max_character_distance: float = 0.3
    #: Shorter documents are not held against the common words: too few of them would be expected.
    words_from: int = 100
    max_word_distance: float = 0.28


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though used many times."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice."""
    size = F.size(words)
    windows = F.transform(
        F.slice(words, 1, F.greatest(size - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")),
    )

    def covered(ordered: Column) -> Column:
        again = F.filter(
            ordered,
            lambda window, i: (F.get(ordered, i - 1)["hash"] == window["hash"])
            | (F.get(ordered, i + 1)["hash"] == window["hash"]),
        )
        return _let(
            F.transform(again, lambda window: window["at"]),
            lambda at: F.size(
                F.array_union(F.array_union(at, F.transform(at, lambda i: i + 1)), F.transform(at, lambda i: i + 2))
            ),
        )

    return _let(F.sort_array(windows), covered)


def _words(text_col: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), SPACE, -1), "")


def _histograms(words: Column) -> Column:
    """Characters in words, in all and of each class, and occurrences of each common word."""

    def of_class(letters: Column, pattern: str) -> Column:
        return F.length(letters) - F.length(F.regexp_replace(letters, f"{pattern}+", ""))

    def occurrences(known: Column, word: str) -> Column:
        rest = F.length(F.replace(known, F.lit(f" {word} "), F.lit("")))
        return (F.length(known) - rest) / F.lit(len(word) + 2)

    known = F.concat(F.lit(" "), F.array_join(F.filter(words, lambda word: word.isin(_WORDS)), "  "), F.lit(" "))
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        _let(
            F.array_join(words, ""),
            lambda letters: F.array(F.length(letters), *(of_class(letters, p) for p in CHARACTER_CLASSES.values())),
        ).alias("characters"),
        _let(known, lambda found: F.array(*(occurrences(found, word).cast("int") for word in _WORDS))).alias("common"),
    )


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, dict]:
    """For each known language, how its documents' characters and common words are distributed.

    Summed over all documents of the language; languages without a word are left
    out.  The result has a fixed size, whatever the size of the corpus.
    """
    found = docs.where(F.col(lang_col).isin(*COMMON_WORDS)).select(
        F.col(lang_col).alias("lang"), _let(_words(text_col), _histograms).alias("found")
    )
    sums = found.groupBy("lang").agg(
        F.sum("found.n_words").alias("n_words"),
        F.array(*(F.sum(F.col("found.characters")[i]) for i in range(len(CHARACTER_CLASSES) + 1))).alias("characters"),
        F.array(*(F.sum(F.col("found.common")[i]) for i in range(len(_WORDS)))).alias("common"),
    )
    references = {}
    for row in sums.where("n_words > 0").collect():
        total, *classes = row["characters"]
        common = [row["common"][_WORDS.index(word)] for word in COMMON_WORDS[row["lang"]]]
        references[row["lang"]] = {
            "characters": [n / total for n in (total - sum(classes), *classes)],
            "common": [n / row["n_words"] for n in (row["n_words"] - sum(common), *common)],
        }
    return references


def jensen_shannon(shares: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (0 to 1) of an array of shares from a reference."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, term: total + term) / 2, F.lit(0.0)))


def judge(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add a struct column ``quality`` with each whole text's counts and verdict.

    Its fields:

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    * ``n_dup_lines``: lines with a word that equal an earlier line,
    * ``n_repeat_words``: words in three-word windows that the text has at least twice,
    * ``character_distance``, ``word_distance``: Jensen-Shannon distances from the
      closest language, null for documents too short to tell or without a reference,
    * ``base_failed``: too few words or too many repeated ones,
    * ``kept``: neither that nor too far from every language.

    A null text has no words and is not kept.  A document is compared with all
    references, whatever its language says, but one in a language without common words
    here is not held against theirs.  All other columns and rows
    stay as they are, but a column ``quality`` is replaced.  References are gathered
    when this is called.
    """
    references = language_references(docs, text_col, lang_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    found = docs.withColumn(
        "quality",
        _let(
            _words(text_col),
            lambda words: F.struct(
                _histograms(words).alias("seen"), _repeated_words(words).cast("long").alias("n_repeat_words")
            ),
        ),
    )

    # A text in a language without a list of common words has few of the others'.
    has_reference = F.coalesce(F.col(lang_col).isin(*COMMON_WORDS), F.lit(True))

    def closest(distances: list[Column]) -> Column:
        return F.array_min(F.array(*distances)) if distances else F.lit(None).cast("double")

    def verdict(found: Column) -> Column:
        seen, n_words = found["seen"], found["seen"]["n_words"]
        total = seen["characters"][0]
        classes = [seen["characters"][i + 1] for i in range(len(CHARACTER_CLASSES))]
        characters = F.array(*(n / total for n in (total - sum(classes[1:], classes[0]), *classes)))
        by_words = []
        for lang, reference in references.items():
            common = [seen["common"][_WORDS.index(word)] for word in COMMON_WORDS[lang]]
            shares = F.array(*(n / n_words for n in (n_words - sum(common[1:], common[0]), *common)))
            by_words.append(jensen_shannon(shares, reference["common"]))
        by_characters = [jensen_shannon(characters, reference["characters"]) for reference in references.values()]
        return F.struct(
            n_words.alias("n_words"),
            total.cast("long").alias("word_chars"),
            classes[-1].cast("long").alias("n_symbols"),
            found["n_repeat_words"].alias("n_repeat_words"),
            F.when(n_words >= rules.characters_from, closest(by_characters)).alias("character_distance"),
            F.when((n_words >= rules.words_from) & has_reference, closest(by_words)).alias("word_distance"),
            (
                (n_words < rules.min_words) | (100 * found["n_repeat_words"] > rules.max_repeated * n_words)
            ).alias("base_failed"),
        )

    def finish(found: Column) -> Column:
        far = (F.coalesce(found["character_distance"], F.lit(0.0)) > rules.max_character_distance) | (
            F.coalesce(found["word_distance"], F.lit(0.0)) > rules.max_word_distance
        )
        repeated = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        return found.withField("n_dup_lines", repeated).withField("kept", ~found["base_failed"] & ~far)

    # Each step names the column once, so a filter on the verdict does not compute it again.
    found = found.withColumn("quality", _let(F.col("quality"), verdict))
    return found.withColumn("quality", _let(F.col("quality"), finish))


def keep_good(docs: DataFrame, rules: Rules = Rules(), text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that :func:`judge` keeps, with the columns that they had."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.struct("*").alias("row"))
    judged = judge(rows, rules)
    return judged.where("quality.kept").select("row.*")
