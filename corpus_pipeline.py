"""From raw documents to packed training sequences.

``run`` applies the stages in order.  Each takes the documents that the stage
before it kept, and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.llm import near_duplicates, packing, quality_rules, repeated_passages, secret_ledger
from skytune.llm.token_ids import tokenizer_file
from skytune.session import materialize
from skytune.sources.tables import table_file


def _count_characters(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with the text, where there is such a column."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.keep_one_per_group(spark, docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A passage that several documents share stays in one of them."""
    cut = repeated_passages.remove_repeated_passages(spark, docs)
    return _count_characters(cut.select(*[F.col(f"`{c}`") for c in docs.columns]))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets in the texts are masked."""
    entries = secret_ledger.update_ledger(spark, docs, secret_ledger.new_ledger(spark))
    return _count_characters(secret_ledger.mask_secrets(docs, entries))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; every stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_file(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
