"""Personal data in texts, by weak supervision.

Patterns find certain spans and doubtful candidates.  Three labelers vote on
each: the strict pattern, gazetteers and known words before it.  Expectation-
maximisation estimates from the votes on the whole corpus how reliable each
labeler is.  The labels that follow train the classifier that decides on the
doubtful ones: it weighs the votes and the words before a span that no labeler
knows, so it picks up cues in languages and trades that the lists lack.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytune.session import materialize
from skytune.sources.tables import table_file

KINDS = ("email", "ip", "card", "phone")
NO, ABSTAIN, YES = 0, 1, 2
UNSEEN = 0.4  # chance of personal data where no labeler votes
LEAST_RIGHT = 0.75

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is only tried from its first digit, which keeps long runs linear.
ADDRESS = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPELLED_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\[at\]|\(at\)) ?[A-Za-z0-9-]{1,63}(?:(?: ?(?:\[dot\]|\(dot\)) ?|\.)[A-Za-z0-9-]{2,63}){1,4}")
LOCAL_PHONE = re.compile(r"[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

# Ends of domains besides those of countries, which have two letters.
TOP_DOMAINS = frozenset("""com org net edu gov mil int info biz name pro museum aero coop jobs mobi travel asia cat tel
    app blog cloud dev email online shop site store tech xyz example test""".split())
CUES = {
    "email": """mail email e-mail mailto contact write address reach kontakt schreiben adresse courriel écrire contacter
        correo escribir contacto posta scrivere contatto endereço""",
    "ip": "ip ipv4 host server address login from gateway dns client adresse serveur servidor",
    "card": "card visa mastercard amex payment credit debit pay karte kreditkarte carte tarjeta carta cartão",
    "phone": """phone tel telephone call mobile fax cell contact whatsapp sms telefon handy anrufen mobil téléphone
        appeler portable teléfono llamar móvil telefono chiamare cellulare telefone ligar""",
}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
OTHER_NUMBERS = frozenset("""isbn issn doi order invoice version serial part item ref sku no. id bestellung rechnung artikel
    commande facture pedido factura ordine fattura""".split())
CONTEXT = 40
WORDS, BUCKETS = 3, 4096  # words before a span that the classifier reads, and the numbers they get
BACKGROUND = 10           # labelled spans from which on a word says more than its kind's average


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that don't overlap, found from their @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all strict matches that pass their check, by kind, then start."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(map(small, m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m[0])) <= 15]
    return found


def doubtful_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates in looser forms that no certain span overlaps."""
    found = []
    if "at]" in text or "at)" in text:
        found += [(0, *m.span()) for m in SPELLED_EMAIL.finditer(text)]
    found += [(3, *m.span()) for m in LOCAL_PHONE.finditer(text) if text[m.start() - 1:m.start()] not in tuple("0123456789+.-")]
    taken = sorted((start, end) for _, start, end in certain)
    starts, reach = [start for start, _ in taken], [0, *accumulate((end for _, end in taken), max)]
    return [c for c in found if reach[bisect_left(starts, c[2])] <= c[1]]


def votes(text: str, kind: int, start: int, end: int, certain: bool) -> list[int]:
    """The labelers' votes on a candidate as one number, a digit in base three each, then numbers of unknown words before it."""
    span = text[start:end]
    if kind == 0:
        last = re.split(r"[.)\] ]", span)[-1].lower()
        known = YES if last in TOP_DOMAINS or len(last) == 2 and last.isalpha() else NO
    elif kind == 1:
        known = NO if span.split(".")[0] in ("0", "127", "255") else YES
    elif kind == 2:
        known = YES if span[0] in "3456" else NO
    else:  # codes differ by country, so no list tells local numbers from others
        known = ABSTAIN
    words = [w.strip(".,:;()\"'") for w in text[max(0, start - CONTEXT):start].lower().split()]
    cues = CUES[KINDS[kind]]
    context = YES if not cues.isdisjoint(words) else NO if not OTHER_NUMBERS.isdisjoint(words) else ABSTAIN
    unknown = {1 + crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words[-WORDS:]
               if w.isalpha() and w not in cues and w not in OTHER_NUMBERS}
    return [(YES if certain else ABSTAIN) * 9 + known * 3 + context, *sorted(unknown)]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row; a span is [kind, start, end, certain, votes, words...], in code points."""
    def of(text: str | None) -> list[list[int]]:
        text = text or ""
        certain = certain_spans(text)
        both = [(s, 1) for s in certain] + [(s, 0) for s in doubtful_spans(text, certain)]
        return [[*s, sure, *votes(text, *s, bool(sure))] for s, sure in both]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "spans": [of(t) for t in batch["text"]]})

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInPandas(run, "doc_id long, spans array<array<long>>")


def reliabilities(ballots: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each ballot (a vote per labeler, cast ``n`` times) is on personal data, by EM.

    Only yes and no votes count; an abstention says nothing.  Each labeler is
    right in a share of its votes, ``LEAST_RIGHT`` at least, so that how common
    a form is cannot turn the meaning of a vote.
    """
    side = ballots - ABSTAIN  # 1 yes, -1 no
    cast = n[:, None] * (side != 0)
    before = np.log(UNSEEN / (1 - UNSEEN))
    p = 1 / (1 + np.exp(-before - side.sum(1)))
    for _ in range(rounds):
        right = np.where(side > 0, p[:, None], 1 - p[:, None])
        share = np.clip(((cast * right).sum(0) + 3) / (cast.sum(0) + 4), LEAST_RIGHT, 0.99)  # three of four right in advance
        p = 1 / (1 + np.exp(-before - side @ np.log(share / (1 - share))))
    return p


def train_classifier(ballots: np.ndarray, kinds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on votes and kind, with uncertain labels; returns the weights.

    Every ballot counts alike, so common ones don't decide on rare ones.
    """
    x = features(ballots, kinds)
    w = np.zeros(x.shape[1])
    for _ in range(50):  # Newton's method with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        curve = (x * (p * (1 - p) / len(x))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w -= np.linalg.solve(curve, x.T @ (p - labels) / len(x) + 1e-3 * w)
    return w


def features(ballots: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Yes and no votes of each labeler, and the kind."""
    return np.concatenate([ballots == YES, ballots == NO, np.eye(len(KINDS))[kinds]], axis=1).astype(float)


def word_evidence(kinds: np.ndarray, words: np.ndarray, yes: np.ndarray, no: np.ndarray) -> dict[tuple[int, int], float]:
    """How much likelier each word stands before personal data of a kind than before other spans, as a logarithm.

    ``yes`` and ``no`` count spans of either sort by kind and word; word 0
    stands for all spans.  Shares are taken within each sort, so how common
    personal data is doesn't matter.  Words of few spans say little.
    """
    total = {k: (y, n) for k, w, y, n in zip(kinds, words, yes, no, strict=True) if w == 0}
    found = {}
    for k, w, y, n in zip(kinds, words, yes, no, strict=True):
        all_yes, all_no = total[k]
        if w and y + n > 0:
            usual = BACKGROUND * (y + n) / (all_yes + all_no)
            ratio = (y + usual) / (all_yes + BACKGROUND) * (all_no + BACKGROUND) / (n + usual)
            found[int(k), int(w)] = float(np.clip(np.log(ratio), -3, 3) * (y + n) / (y + n + BACKGROUND))
    return found


def learn_spans(candidates: DataFrame) -> tuple[dict[tuple[int, int], float], dict[tuple[int, int], float]]:
    """What speaks for personal data, as log odds: by (kind, votes) and, on top, by (kind, word before).

    Learned from all candidates.  The driver gets a count for each kind, ballot
    and word number, at most 4 x 27 x 4097 however large the corpus.
    """
    each = candidates.select(F.explode("spans").alias("s")).select(
        F.col("s")[0].alias("kind"), F.col("s")[4].alias("votes"),
        F.explode(F.concat(F.array(F.lit(0).cast("long")), F.slice("s", F.lit(6), F.size("s")))).alias("word"))
    counted = each.groupBy("kind", "votes", "word").count().toPandas().sort_values(["kind", "votes", "word"])
    seen = counted[counted["word"] == 0]
    if seen.empty:
        return {}, {}
    kinds, cast, n = (seen[c].to_numpy(np.int64) for c in ("kind", "votes", "count"))
    ballots = np.stack([cast // 9, cast // 3 % 3, cast % 3], axis=1)
    labels = np.empty(len(seen))
    for kind in np.unique(kinds):
        labels[kinds == kind] = reliabilities(ballots[kinds == kind], n[kinds == kind])
    keys = list(zip(kinds.tolist(), cast.tolist(), strict=True))
    odds = features(ballots, kinds) @ train_classifier(ballots, kinds, labels)

    # Words learn from each label as far as it is sure, and nothing where no labeler voted.
    sure = np.where((ballots == ABSTAIN).all(axis=1), 0, 2 * labels - 1)
    sure = counted.merge(seen.assign(sure=sure)[["kind", "votes", "sure"]], on=["kind", "votes"])["sure"].to_numpy()
    weighed = counted.assign(yes=counted["count"] * np.maximum(sure, 0), no=counted["count"] * np.maximum(-sure, 0))
    by_word = weighed.groupby(["kind", "word"], as_index=False)[["yes", "no"]].sum()
    return (dict(zip(keys, odds.tolist(), strict=True)),
            word_evidence(*(by_word[c].to_numpy() for c in ("kind", "word", "yes", "no"))))


def find_personal_data(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least: float = 0.5) -> DataFrame:
    """Personal data of every row: doc_id, a count per kind, base_sha256 and spans.

    Certain spans always stay and are what the counts and ``base_sha256``
    cover; ``spans`` also lists doubtful ones that the trained classifier takes
    for personal data with a probability of ``least`` or more.  Both lists are
    ``kind:start:end`` by kind, then start.  Null and empty texts have none;
    repeated rows each get a row; other columns are not read.
    """
    candidates = materialize(spark, find_candidates(docs, id_col, text_col), "personal-data")
    by_votes, by_word = learn_spans(candidates)
    needed = float(np.log(least / (1 - least)))
    likely = lambda s: by_votes[s[0], s[4]] + sum(by_word.get((s[0], w), 0) for w in s[5:]) >= needed

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        listed = lambda spans: ",".join(f"{KINDS[s[0]]}:{s[1]}:{s[2]}" for s in sorted(tuple(s[:3]) for s in spans))
        for batch in batches:
            rows = []
            for spans in batch["spans"]:
                certain = [s for s in spans if s[3]]
                more = [s for s in spans if not s[3] and likely(s)]
                rows.append([sum(s[0] == k for s in certain) for k in range(len(KINDS))]
                            + [hashlib.sha256(listed(certain).encode()).hexdigest(), listed([*certain, *more])])
            result = pd.DataFrame(rows, columns=[f"n_{k}" for k in KINDS] + ["base_sha256", "spans"])
            result.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield result

    counts = "".join(f"n_{k} long, " for k in KINDS)
    return candidates.mapInPandas(run, f"doc_id long, {counts}base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    return find_personal_data(spark, spark.read.parquet(table_file(base_dir, "documents")))
