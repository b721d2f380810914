"""Secret scan of texts with a ledger: each distinct text is scanned once per version of the rules."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.session import materialize, work_dir
from skytune.sources.sinks import exists
from skytune.sources.tables import table_file

MASK = "<secret>"
BLOCK = 1024


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has at least ``length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    length: int = 1
    base: bool = True


NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE = "[A-Za-z0-9+/_.=-]+"
KEY_NAME = "[A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"

# Hex digits and access keys are taken in whole runs, so a least length in the
# pattern finds the same runs as a check afterwards.  A private key goes up to
# its END line, whatever header lines it has.  Without one it goes on as long as
# there are runs of key text, so a mere mention of the BEGIN line ends there;
# line breaks may be written as a backslash and a letter, as in JSON.  An
# assignment takes the name after it for its value, so behind an even number of
# names the value itself is found by a rule of its own.
RULES = (
    SecretRule("assign", f"{NAME}({VALUE})", group=1, length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
    SecretRule("private_key", f"-----BEGIN {KEY_NAME}(?:[^-]*+(?:-(?!----)[^-]*+){{0,200}}+-----END {KEY_NAME}"
               r"|(?:(?:\s|\\+[nrt])*+[A-Za-z0-9+/=]{24,}+)*+)", base=False),
    SecretRule("named_twice", f"(?:{NAME}{NAME})++(?:{NAME}{VALUE}|({VALUE}))", group=1, length=6, base=False),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+", base=False),
    SecretRule("service_token", r"(gh[pousr]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+)", base=False),
)


def rules_version(rules: tuple[SecretRule, ...]) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr([astuple(r) for r in rules]).encode()).hexdigest()[:16]


def blob(text: Column) -> Column:
    """Content address of a text; a null text is like an empty one."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan(blobs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(blob, found) for every row of ``blobs`` (blob, text).

    ``found`` has an entry for each rule that matches at all: the sizes of what
    stands before each match, of the match and of the part that counts.
    """
    def sizes(number: int, rule: SecretRule) -> Column:
        pattern = F.lit(rule.pattern)
        parts = F.arrays_zip(F.split("text", rule.pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0)),
                             F.regexp_extract_all("text", pattern, F.lit(rule.group)))
        lengths = F.transform(parts, lambda p: F.struct(
            F.length(p["0"]).alias("gap"), F.length(p["1"]).alias("match"), F.length(p["2"]).alias("value")))
        return F.when(F.col("text").rlike(rule.pattern), F.struct(F.lit(number).alias("rule"), lengths.alias("parts")))

    return blobs.select("blob", F.array_compact(F.array(*[sizes(i, r) for i, r in enumerate(rules)])).alias("found"))


def secret_spans(scanned: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(blob, secrets) of the scanned texts that hold any; secrets are sorted (start, rule, end) in code points.

    The text between the matches and the matches themselves make up the whole
    text, so running sums over both give the positions.
    """
    parts = (scanned.select("blob", F.explode("found").alias("found"))
             .select("blob", "found.rule", F.posexplode("found.parts").alias("at", "part")))
    least = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (i, r.length)])
    return (parts.select("blob", "rule", "at", "part.*")
            .withColumn("end", F.expr("sum(gap + coalesce(match, 0)) OVER (PARTITION BY blob, rule ORDER BY at)"))
            .where(F.col("match").isNotNull() & (F.col("value") >= least[F.col("rule")]))
            .select("blob", F.struct((F.col("end") - F.col("match")).alias("start"), "rule", "end").alias("secret"))
            .groupBy("blob").agg(F.sort_array(F.collect_list("secret")).alias("secrets")))


def update_ledger(spark: SparkSession, docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES,
                  text_col: str = "text") -> DataFrame:
    """Scan the texts that the ledger doesn't have for these rules, add them to it and return its entries.

    ``ledger`` is a folder that all executors reach.  An entry is a text's
    SHA-256 and its secrets, an empty list if there are none; entries are kept
    by version of the rules.  A run that breaks off adds nothing and can be
    repeated.
    """
    version = rules_version(rules)
    blobs = docs.select(blob(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    if exists(spark, ledger):
        seen = spark.read.parquet(ledger).where(F.col("rules") == version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    scanned = materialize(spark, scan(blobs.dropDuplicates(["blob"]), rules), "scanned")
    entries = scanned.join(secret_spans(scanned, rules), "blob", "left").select(
        "blob", F.lit(version).alias("rules"), F.coalesce("secrets", F.array()).alias("secrets"))
    entries.write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger).where(F.col("rules") == version).select("blob", "secrets")


def secret_reports(docs: DataFrame, entries: DataFrame, rules: tuple[SecretRule, ...] = RULES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings joined back to every row: doc_id, a count for each base kind, base_sha256 and spans.

    ``spans`` lists ``kind:start:end`` by start, then in the order of the
    rules; ``base_sha256`` is the SHA-256 of the same list of base kinds.  Null
    and empty texts have none.  Repeated rows each get a row, however many
    share a text; other columns are not read.
    """
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    base = [i for i, r in enumerate(rules) if r.base]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("secrets", lambda s: s["rule"] == i)).cast("long")
    found = entries.where(F.size("secrets") > 0).select(
        "blob", *[count(i).alias(f"n_{rules[i].kind}") for i in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["rule"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
    paths = docs.select(F.col(id_col).alias("doc_id"), blob(F.col(text_col)).alias("blob"))
    return paths.join(found, "blob", "left").select(
        "doc_id", *[F.coalesce(f"n_{rules[i].kind}", F.lit(0).cast("long")).alias(f"n_{rules[i].kind}") for i in base],
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"))


def kept_parts(entries: DataFrame) -> DataFrame:
    """(blob, parts, rest) of the texts with secrets: what stands before each masked span, and where the last one ends.

    Secrets that overlap make one span.  Positions are in code points.
    """
    before = "PARTITION BY blob ORDER BY s.start, s.end, s.rule ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    spans = (entries.select("blob", F.explode("secrets").alias("s"))
             .select("blob", "s.start", "s.end", F.expr(f"coalesce(max(s.end) OVER ({before}), 0L)").alias("from")))
    part = F.when(F.col("start") >= F.col("from"), F.struct("from", F.col("start").alias("to")))
    return spans.groupBy("blob").agg(F.sort_array(F.collect_list(part)).alias("parts"), F.max("end").alias("rest"))


def mask_secrets(docs: DataFrame, entries: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``<secret>``; other texts and columns stay as they are.

    The spans of the ledger are masked in the text as it was scanned.
    """
    text = F.col(f"`{text_col}`")
    # Cut into blocks first, so that a part is found without counting from the start of the text.
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def masked(blocks: Column) -> Column:
        def piece(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            near = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
            return F.array_join(near, "").substr((start % BLOCK + 1).cast("int"), (end - start).cast("int"))

        parts = F.transform("_parts", lambda p: F.concat(piece(p["from"], p["to"]), F.lit(MASK)))
        return F.concat(F.array_join(parts, ""), piece(F.col("_rest"), F.length(text).cast("long")))

    whole = F.element_at(F.transform(F.array(blocks), masked), 1)
    found = kept_parts(entries).select(F.col("blob").alias("_blob"), F.col("parts").alias("_parts"), F.col("rest").alias("_rest"))
    return docs.join(found, blob(text) == F.col("_blob"), "left").select(*[
        F.when(F.col("_blob").isNotNull(), whole).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
        for c in docs.columns])


def new_ledger(spark: SparkSession) -> str:
    """Place for a ledger of its own in the shared work folder."""
    return f"{work_dir(spark)}/secret-ledgers/{uuid.uuid4().hex}"


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, scanned with a new ledger."""
    docs = spark.read.parquet(table_file(base_dir, "documents"))
    return secret_reports(docs, update_ledger(spark, docs, new_ledger(spark)))
