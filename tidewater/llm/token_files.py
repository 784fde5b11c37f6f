"""Token ids in Arrow files of equal-length sequences.

Each file is an Arrow IPC file whose batches hold fixed-size lists: ``ids`` and
``mask`` (false for padding), both ``size`` long, so row *n* starts at a known byte
of the mapped file. ``doc_ids`` and ``doc_ends`` name the documents that end in a
row and where. Ids take 16 bits when the vocabulary allows it, else 32.

Documents are written in ascending ``doc_id`` order (nulls first) and never span
two files. Spark's own writer and reader move the files, so any file system that
Spark reaches will do.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.tokens import encode

MAGIC = "ARROW1"  # closes every Arrow file
BATCH_ROWS = 256


def write_token_files(docs: DataFrame, path: str, tokenizer: str, size: int = 2048,
                      file_tokens: int = 1 << 22) -> None:
    """Write ``docs`` below ``path``, about ``file_tokens`` tokens to a file.

    An empty table leaves a folder without token files. A null text is empty.
    """
    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from tokenizers import Tokenizer
        small = Tokenizer.from_file(tokenizer).get_vocab_size() <= 1 << 16
        held: list[np.ndarray] = []
        names: list[int | None] = []
        count = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"], tokenizer)):
                held.append(ids.astype("<u2") if small else ids)
                names.append(None if pd.isna(doc_id) else int(doc_id))
                count += len(ids)
                if count >= file_tokens:
                    yield pd.DataFrame({"value": [token_file(held, names, size)]})
                    held, names, count = [], [], 0
        if held:
            yield pd.DataFrame({"value": [token_file(held, names, size)]})

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    # One record per file; the closing magic is the record's line separator, so the
    # text writer leaves exactly the bytes of an Arrow file.
    (ordered.mapInPandas(files, "value binary").select(F.col("value").cast("string"))
     .write.option("maxRecordsPerFile", 1).option("lineSep", MAGIC).text(path))


def token_file(documents: list[np.ndarray], names: list[int | None], size: int) -> bytes:
    """The bytes of an Arrow file, without the closing magic."""
    ends = np.cumsum([len(d) for d in documents]) - 1
    rows = int(ends[-1]) // size + 1
    ids = np.zeros(rows * size, dtype=documents[0].dtype)
    ids[:ends[-1] + 1] = np.concatenate(documents)
    mask = np.arange(rows * size) <= ends[-1]
    cuts = pa.array(np.searchsorted(ends // size, np.arange(rows + 1)), pa.int32())
    table = pa.table({
        "ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), size),
        "mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), size),
        "doc_ids": pa.ListArray.from_arrays(cuts, pa.array(names, pa.int64())),
        "doc_ends": pa.ListArray.from_arrays(cuts, pa.array(ends % size, pa.int32()))})
    sink = io.BytesIO()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_ROWS)
    return sink.getvalue()[:-len(MAGIC)]


def open_sequences(content: bytes) -> pa.Table:
    """The sequences of one file, as views of ``content``."""
    return pa.ipc.open_file(pa.BufferReader(content)).read_all()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files below ``path``: ``doc_id``, ``start``, ``n_tokens``,
    ``ids_crc32``. ``start`` counts the tokens of all documents before it."""
    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                table = open_sequences(content)
                rows = []
                carry: list[np.ndarray] = []
                done = 0
                for part in table.to_batches():
                    ids = part["ids"].values.to_numpy()
                    size = part["ids"].type.list_size
                    row = np.repeat(np.arange(len(part)),
                                    part["doc_ends"].value_lengths().to_numpy())
                    ends = row * size + part["doc_ends"].flatten().to_numpy() + 1
                    begin = 0
                    for doc_id, end in zip(part["doc_ids"].flatten().to_pylist(), ends):
                        whole = np.concatenate([*carry, ids[begin:end]]).astype("<u4")
                        rows.append((name, doc_id, done, len(whole), zlib.crc32(whole)))
                        done, begin, carry = done + len(whole), int(end), []
                    carry.append(ids[begin:])
                found = pd.DataFrame(rows, columns=["file", "doc_id", "start", "n_tokens",
                                                    "ids_crc32"])
                found["doc_id"] = found["doc_id"].astype("Int64")
                yield found

    files = spark.read.format("binaryFile").load(path).where(F.col("length") > len(MAGIC))
    found = files.select("path", "content").mapInPandas(
        documents, "file string, doc_id long, start long, n_tokens long, ids_crc32 long")
    # Spark numbers the writer's tasks and each task's files; one row per file
    number = [F.regexp_extract("file", r"part-(\d+)-.*-c(\d+)\.\w+$", n).cast("long")
              for n in (1, 2)]
    before = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    firsts = (found.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
              .select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first")))
    return found.join(firsts, "file").select(
        "doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
