"""Quality filter: a table of thresholds over text measures, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.sources.tables import table_file

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 0.2
# Some of the most frequent words of languages in Latin letters.
STOP_WORDS = (
    "the", "be", "to", "of", "and", "that", "have", "with", "in", "is", "was", "for", "on", "it", "at", "by",  # English
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "dans", "pour", "en", "du", "par",  # French
    "der", "die", "das", "und", "ist", "zu", "den", "von", "mit", "im", "ein", "eine", "nicht", "auf",  # German
    "el", "los", "las", "y", "una", "por", "con", "del", "se", "no", "al", "es",  # Spanish
    "il", "di", "che", "non", "per", "della", "sono",  # Italian
    "o", "os", "do", "da", "em", "um", "uma", "não", "com",  # Portuguese
    "het", "een", "van", "dat", "niet", "op", "voor",  # Dutch
    "w", "na", "nie", "z", "jest", "się",  # Polish
    "och", "att", "som", "det", "av", "är", "og", "på", "ikke", "til",  # Swedish, Danish, Norwegian
    "ja", "ei", "että", "oli", "je", "že", "az", "egy", "hogy",  # Finnish, Czech, Hungarian
    "şi", "și", "nu", "din", "ve", "bir", "bu", "için", "yang", "dan", "là", "và", "của",  # Romanian, Turkish, Indonesian, Vietnamese
)
# A letter of another script, for whose languages there is no list.
OTHER_LETTER = r"[\p{L}&&[^\p{IsLatin}]]"


@dataclass(frozen=True)
class Ratio:
    """Keep a text only if ``part / whole`` is within [low, high]; a whole of zero counts as one."""

    part: str
    whole: str
    low: float = float("-inf")
    high: float = float("inf")


# Usual limits for web text: words of ordinary length, few symbols, some of the
# words that any running text has, and lines that mostly differ.
RULES = (
    Ratio("word_chars", "n_words", low=2, high=20),
    Ratio("n_symbols", "n_words", high=0.1),
    Ratio("n_stop_words", "n_words", low=0.01),
    Ratio("n_dup_lines", "n_lines", high=0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words which the text has twice or more."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(places: Column) -> Column:
        # Rising starts: each window adds the words that the one before doesn't hold.
        nothing = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        add = lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last"))
        return F.aggregate(places, nothing, add, lambda a: a["n"])

    def repeated(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twice = lambda s: F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"])
                                   | (x["hash"] == F.get(s, i + 1)["hash"]))
        places = _let(ordered, lambda s: F.sort_array(F.transform(twice(s), lambda x: x["at"])))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(places))

    return F.when(F.size(words) < WINDOW, 0).otherwise(_let(hashes, repeated))


def measures(text: Column) -> Column:
    """All measures of a text as one struct of longs; a null text is like an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS) | x.rlike(OTHER_LETTER))).cast("long").alias("n_stop_words")))
    by_lines = _let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    by_chars = F.struct(
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    return F.struct(by_words.alias("words"), by_lines.alias("lines"), by_chars.alias("chars"))


def failed(rule: Ratio) -> Column:
    """True if the rule rejects a text; ratios are compared without dividing."""
    part, whole = F.col(rule.part), F.greatest(F.col(rule.whole), F.lit(1))
    return (part < rule.low * whole) | (part > rule.high * whole)


def judge_quality(docs: DataFrame, rules: tuple[Ratio, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row: doc_id, the measures, base_failed and kept.

    ``base_failed`` marks texts of fewer than ten words and those of which over
    a fifth of the words stand in repeated five-word windows; ``kept`` also
    asks for all ``rules``.  Words in scripts other than Latin count as stop
    words, since there is no list for them.  Null and empty texts have no words and fail.
    Repeated rows each get a row; other columns are not read.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m"))
    flat = measured.select("doc_id", "m.words.*", "m.lines.*", "m.chars.*")
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > int(100 * MAX_REPEATED) * F.col("n_words"))
    verdict = reduce(lambda a, b: a | b, map(failed, rules), base)
    return flat.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), (~verdict).alias("kept"), "n_stop_words", "n_lines")


def keep_good_documents(docs: DataFrame, rules: tuple[Ratio, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes, with their columns as they are."""
    numbered = docs.withColumn("_row", F.struct(*[F.col(f"`{c}`") for c in docs.columns]))
    kept = judge_quality(numbered, rules, id_col="_row", text_col=f"`{text_col}`").where("kept")
    return kept.select("doc_id.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdicts of the whole ``documents`` table."""
    return judge_quality(spark.read.parquet(table_file(base_dir, "documents")))
