"""Binary token files: all ids in one array, with document boundaries as an Elias-Fano list.

A file holds, one after the other: the ids (2 or 4 bytes each), the doc_ids
(8 bytes each, ``NO_ID`` for null), the low and the high part of the list of
document ends, and a trailer that gives the sizes of these parts.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytune.llm.elias_fano import EliasFano
from skytune.llm.token_ids import ID_TYPE, tokenizer_file, word_encoder
from skytune.session import materialize, work_dir
from skytune.sources.tables import table_file

END_ID = 2
NO_ID = -(1 << 63)
MAGIC = b"TOKENSEF"
TRAILER = "<8sBBQQQQ"  # magic, bytes an id, low bits, documents, ids, low bytes, high bytes
ROWS_AT_ONCE = 1000


@dataclass(frozen=True)
class TokenFile:
    """An open token file: documents by position, read on demand."""

    source: object
    id_type: np.dtype
    doc_ids: np.ndarray
    ends: EliasFano

    @classmethod
    def open(cls, path: str) -> TokenFile:
        files, inner = fs.FileSystem.from_uri(path)
        source = files.open_input_file(inner)
        size = source.size()
        magic, width, low_bits, docs, ids, low, high = struct.unpack(
            TRAILER, source.read_at(struct.calcsize(TRAILER), size - struct.calcsize(TRAILER)))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        at = ids * width
        doc_ids = np.frombuffer(source.read_at(8 * docs, at), "<i8")
        parts = source.read_at(low + high, at + 8 * docs)
        return cls(source, np.dtype(f"<u{width}"), doc_ids, EliasFano(docs, low_bits, parts[:low], parts[low:]))

    def tokens(self, i: int) -> np.ndarray:
        """Ids of the i-th document, found through the boundary list."""
        return self.between(self.ends.select(i - 1) if i else 0, self.ends.select(i))

    def between(self, first: int, last: int) -> np.ndarray:
        width = self.id_type.itemsize
        return np.frombuffer(self.source.read_at((last - first) * width, first * width), self.id_type)


def full_uri(spark: SparkSession, folder: str) -> str:
    """A folder's URI as Spark resolves it: without a scheme it lies on the cluster's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = files.makeQualified(path).toString()
    return uri if "://" in uri else uri.replace(":/", ":///", 1)


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of all documents, each with ``end_id`` behind it, in ascending doc_id order.

    ``folder`` must be new, a URI or path that all executors reach.  Each task
    writes one file under a name of its own and renames it when complete, so a
    task that is run again leaves the same file.  Returns the files in order:
    part, path, documents, ids.  Null texts count as empty, null doc_ids come
    first; rows that share a doc_id stand together in an order set by their texts.
    An empty table gives no files in the result.
    """
    folder = full_uri(spark, folder)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    end = np.array([end_id], ID_TYPE).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        files, inner = fs.FileSystem.from_uri(folder)
        files.create_dir(inner, recursive=True)
        target, own = f"{inner}/part-{part:05d}.tokens", f"{inner}/.writing-{part:05d}-{uuid.uuid4().hex}"
        doc_ids, lengths = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        with files.open_output_stream(own) as out:
            for batch in batches:
                doc_ids.append(batch["doc_id"].astype("Int64").fillna(NO_ID).to_numpy(np.int64))
                for ids, counts in encoder.encode_all(batch["text"], end):
                    lengths.append(counts)
                    out.write(ids.astype(f"<u{width}").tobytes())
            ends = np.cumsum(np.concatenate(lengths))
            total, count = int(ends[-1]) if len(ends) else 0, len(ends)
            ends = EliasFano.of(ends)
            out.write(np.concatenate(doc_ids).astype("<i8").tobytes() + ends.low + ends.high)
            out.write(struct.pack(TRAILER, MAGIC, width, ends.low_bits, count, total, len(ends.low), len(ends.high)))
        files.move(own, target)
        if count:
            yield pd.DataFrame([(part, f"{folder}/part-{part:05d}.tokens", count, total)],
                               columns=["part", "path", "documents", "ids"])

    ordered = source.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(spark, ordered.mapInPandas(run, "part int, path string, documents long, ids long"), "manifest")


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, as read from the files.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit numbers.
    """
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("base"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch["path"], batch["base"], strict=True):
                file = TokenFile.open(path)
                ends = file.ends.values()
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), ROWS_AT_ONCE):
                    some = slice(at, at + ROWS_AT_ONCE)
                    first = int(starts[at])
                    ids = memoryview(file.between(first, int(ends[some][-1])).astype(ID_TYPE).tobytes())
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(((starts[some] - first) * ID_TYPE.itemsize).tolist(),
                                                                 ((ends[some] - first) * ID_TYPE.itemsize).tolist(), strict=True)]
                    doc_ids = pd.Series(file.doc_ids[some]).astype("Int64")
                    yield pd.DataFrame({"doc_id": doc_ids.mask(doc_ids == NO_ID), "start": base + starts[some],
                                        "n_tokens": ends[some] - starts[some], "ids_crc32": sums})

    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInPandas(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table written to token files in the shared work folder and read back."""
    docs = spark.read.parquet(table_file(base_dir, "documents"))
    folder = f"{work_dir(spark)}/token-files/{uuid.uuid4().hex}"
    return read_token_files(write_token_files(spark, docs, tokenizer_file("byte_bpe_50k.json"), folder))
