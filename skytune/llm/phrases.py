"""Phrases whose words stand together more often than apart, by language.

Texts are cut into shards of bounded size, each with a dictionary of its own.
Words that are frequent in a language get ids; phrases of such ids are counted
per shard in counting quotient filters, which are then merged range by range.
No phrase can be more frequent than its rarest word, so nothing is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytune.llm.quotient_filter import MAX_WORDS, PhraseKeys, count_keys, merge_filters, write_filter
from skytune.session import materialize
from skytune.sources.tables import table_file

MIN_COUNT = 30
TOP = 2000
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
SHARD_WORDS = 1_000_000
BUCKET_PHRASES = 2_000_000
BLOCK_BYTES = 1_000_000
BUCKET_WORDS = 100_000

BREAK = b"."  # stands for every character that ends a piece
BREAKS = b".,;:!?\n\x0b\x0c\r"
UNIFY = bytes.maketrans(BREAKS + bytes(range(ord("A"), ord("Z") + 1)),
                        BREAK * len(BREAKS) + bytes(range(ord("a"), ord("z") + 1)))


class LocalWords(dict):
    """Numbers words in the order in which they are first asked for; 0 is the end of a piece."""

    def __init__(self) -> None:
        self.numbers = count()
        self[BREAK]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = next(self.numbers)
        return number


def _blocks(text: bytes) -> Iterator[bytes]:
    """Parts of a text that end with a piece, so that no list of words gets very long."""
    start = 0
    while start < len(text):
        end = text.find(BREAK, start + BLOCK_BYTES)
        end = len(text) if end < 0 else end + 1
        yield text[start:end]
        start = end


def text_shards(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Texts as word numbers: rows of shard, lang, words, counts and numbers, of bounded size."""
    source = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shards = count(TaskContext.get().partitionId() << 32)
        words: dict[str, LocalWords] = {}
        parts: dict[str, list[np.ndarray]] = {}
        held = 0

        def table() -> pd.DataFrame:
            rows = []
            for lang, known in words.items():
                numbers = np.concatenate(parts[lang])
                counts = np.bincount(numbers, minlength=len(known))
                rows.append((next(shards), lang, list(known)[1:], counts[1:],
                             numbers.astype(np.min_scalar_type(len(known) - 1)).tobytes()))
            return pd.DataFrame(rows, columns=["shard", "lang", "words", "counts", "numbers"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                for block in _blocks((text or b"").translate(UNIFY)):
                    found = block.replace(BREAK, b" . ").split()
                    found.append(BREAK)
                    known = words.setdefault(lang, LocalWords())
                    parts.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, found), np.int32, len(found)))
                    held += len(found)
                    if held >= SHARD_WORDS:
                        yield table()
                        words, parts, held = {}, {}, 0
        yield table()

    return source.mapInPandas(run, "shard long, lang string, words array<binary>, counts array<long>, numbers binary")


def frequent_words(shards: DataFrame, min_count: int) -> DataFrame:
    """Places of frequent words in the shards' dictionaries: shard, at, lang, word, n and id.

    ``n`` is how often the word is found in its language, at least
    ``min_count`` times.  Ids start at 1 and leave few gaps.
    """
    buckets = (shards.agg(F.sum(F.size("words"))).first()[0] or 0) // BUCKET_WORDS + 1
    words = shards.select("shard", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w")).select(
        "shard", "at", "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    words = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)))
    counted = words.withColumn("n", F.sum("count").over(Window.partitionBy("bucket", "lang", "word")))
    in_bucket = F.dense_rank().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    return counted.where(F.col("n") >= min_count).select(
        "shard", "at", "lang", "word", "n", ((in_bucket - 1) * F.lit(buckets) + F.col("bucket") + 1).alias("id"))


def count_phrases(shards: DataFrame, places: DataFrame, vocabulary: DataFrame, min_count: int) -> DataFrame:
    """(ids, n) of phrases of two to four frequent words that stand together at least ``min_count`` times."""
    size = shards.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n))).first()[0] or 0
    bits = int(vocabulary.agg(F.max("id")).first()[0] or 1).bit_length()
    keys = PhraseKeys(bits)
    bucket_bits = min(keys.half, (size * (MAX_WORDS - 1) // BUCKET_PHRASES).bit_length())
    high_bits = keys.half - bucket_bits
    ids = places.groupBy("shard").agg(F.collect_list("at").alias("at"), F.collect_list("id").alias("id"))

    def count_shard(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for numbers, size, at, own in batch.itertuples(index=False):
                numbers = np.frombuffer(numbers, np.min_scalar_type(size))
                known = np.zeros(size + 1, np.uint64)  # 0: rare words and ends of pieces
                known[np.asarray(at) + 1] = own
                words = np.concatenate([known[numbers], np.zeros(MAX_WORDS, np.uint64)])
                parts, starts, none = [], np.flatnonzero(words), np.uint64(0)
                for n in range(2, MAX_WORDS + 1):
                    starts = starts[words[starts + n - 1] > 0]
                    parts.append(keys.permute([words[starts + i] if i < n else none for i in range(MAX_WORDS)]))
                high, low = map(np.concatenate, zip(*parts, strict=True))
                high, low, counts = count_keys(high, low, np.ones(len(high), np.int64))
                bucket = (high >> np.uint64(high_bits)).astype(np.int64) if bucket_bits else np.zeros(len(high), np.int64)
                rest = high & np.uint64((1 << high_bits) - 1)
                cuts = [0, *np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
                rows = [(bucket[a], write_filter(rest[a:b], low[a:b], counts[a:b], high_bits, keys.half))
                        for a, b in zip(cuts, cuts[1:]) if a < b]
                yield pd.DataFrame(rows, columns=["bucket", "filter"]).astype({"bucket": "int64"})

    def merge(bucket: tuple[int], filters: pd.DataFrame) -> pd.DataFrame:
        high, low, counts = merge_filters(list(filters["filter"]), high_bits, keys.half)
        often = counts >= min_count
        high = high[often] | (np.uint64(int(bucket[0]) << high_bits) if bucket_bits else np.uint64(0))
        words = np.stack(keys.restore(high, low[often]), axis=1).astype(np.int64)
        return pd.DataFrame({"ids": [row[row > 0] for row in words], "n": counts[often]})

    filters = shards.select("shard", "numbers", F.size("words").alias("size")).join(ids, "shard").drop("shard").mapInPandas(
        count_shard, "bucket long, filter binary")
    return filters.groupBy("bucket").applyInPandas(merge, "ids array<long>, n long")


def score_cuts(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add l, r and score of each phrase's lowest-scoring cut; ties go to the shortest first part.

    A cut's score compares how often the phrase occurs with how often its two
    parts do, in exact decimals.  ``counts`` has every phrase and single word.
    """
    cuts = phrases.select("ids", "n", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("ids", F.lit(1), F.col("k"))).withColumn(
        "rest", F.slice("ids", F.col("k") + 1, F.lit(MAX_WORDS)))
    cuts = (cuts.join(counts.select(F.col("ids").alias("first"), F.col("n").alias("l")), "first")
            .join(counts.select(F.col("ids").alias("rest"), F.col("n").alias("r")), "rest"))
    score = F.expr(f"CAST({SCORE_SCALE} AS DECIMAL(10,0)) * CAST(n AS DECIMAL(20,0)) "
                   "div (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    best = cuts.groupBy("ids", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return best.select("ids", "n", "cut.l", "cut.r", "cut.score")


def drop_absorbed(phrases: DataFrame, percent: int = ABSORBED_PERCENT) -> DataFrame:
    """Drop phrases that stand inside one longer phrase nearly as often as at all."""
    longer = phrases.where(F.size("ids") > 2).select("ids", F.col("n").alias("around"))
    inner = longer.select("around", "ids", F.explode(F.sequence(F.lit(2), F.size("ids") - 1)).alias("length")).select(
        "around", "ids", "length", F.explode(F.sequence(F.lit(1), F.size("ids") - F.col("length") + 1)).alias("at"))
    around = inner.groupBy(F.slice("ids", F.col("at"), F.col("length")).alias("ids")).agg(F.max("around").alias("around"))
    wide = "decimal(20,0)"
    absorbed = F.col("around").cast(wide) * 100 >= F.col("n").cast(wide) * percent
    return phrases.join(around, "ids", "left").where(~F.coalesce(absorbed, F.lit(False))).drop("around")


def find_collocations(spark: SparkSession, docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words, those most bound together first.

    Returns lang, rank, phrase, a (how often the phrase occurs), l and r (how
    often the two parts of its weakest cut do), n (words in the language) and
    score.  Letters A-Z count as lower case; phrases never reach over
    ``. , ; : ! ?`` or line ends.

    Null and empty texts have no words, a null language is ``und``, repeated
    rows count as often as they occur, and an empty table gives no rows.
    Other columns are not read.
    """
    shards = materialize(spark, text_shards(docs, text_col, lang_col), "text-shards")
    places = materialize(spark, frequent_words(shards, min_count), "frequent-words")
    vocabulary = materialize(spark, places.groupBy("lang", "word", "id").agg(F.first("n").alias("n")), "vocabulary")
    phrases = materialize(spark, count_phrases(shards, places, vocabulary, min_count), "phrases")
    counts = phrases.unionByName(vocabulary.select(F.array("id").alias("ids"), "n"))
    scored = drop_absorbed(score_cuts(phrases, counts))

    words = scored.withColumn("key", F.col("ids")).select("key", F.posexplode("ids").alias("at", "id"))
    word = F.struct("at", F.col("word").cast("string").alias("word"))
    texts = words.join(vocabulary.select("id", "lang", "word"), "id").groupBy("key").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(word)).alias("w"))
    texts = texts.select(F.col("key").alias("ids"), "lang", F.array_join(F.col("w.word"), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = scored.join(texts, "ids").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = shards.groupBy("lang").agg(
        F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)).alias("total"))
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
        F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language in the whole ``documents`` table."""
    return find_collocations(spark, spark.read.parquet(table_file(base_dir, "documents")))
