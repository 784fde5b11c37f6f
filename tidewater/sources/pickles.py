"""Decoding pickled uploads of record lists.

Decoding runs in ``mapInPandas`` on the executors: each task decodes the
payloads of its own rows, so uploads never pass through the driver. The
unpickler refuses every global name (class or function), which makes loading
untrusted uploads safe: only plain containers and scalar values can be built.
"""

from __future__ import annotations

import io
import pickle
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.sources.files import check_visible

# Tasks run this module's functions; ship their code with the task so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REVIEW_FIELDS = ("name", "rating", "convenience", "security", "functionality", "comment")
REVIEW_NUMERIC = ("rating", "convenience", "security", "functionality")

DECODED_SCHEMA = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("convenience", T.DoubleType()),
    T.StructField("security", T.DoubleType()),
    T.StructField("functionality", T.DoubleType()),
    T.StructField("comment", T.StringType()),
    T.StructField("error", T.StringType()),
])

PLAIN_TYPES = (str, int, float, bool, type(None))


class _NoGlobalsUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"payload names {module}.{name}")


def decode_records(payload: bytes) -> list[dict]:
    """Decode one payload into its records, or raise ValueError with a reason."""
    stream = io.BytesIO(payload)
    try:
        obj = _NoGlobalsUnpickler(stream).load()
    except pickle.UnpicklingError as exc:
        msg = str(exc)
        if msg.startswith("payload names"):
            raise ValueError(f"refused: {msg}") from None
        raise ValueError(f"undecodable: {msg}") from None
    except Exception as exc:
        raise ValueError(f"undecodable: {type(exc).__name__}: {exc}") from None
    if stream.read(1):
        raise ValueError("undecodable: trailing bytes after the pickle")
    if not isinstance(obj, list):
        raise ValueError(f"not a list: {type(obj).__name__}")
    for element in obj:
        if not isinstance(element, dict):
            raise ValueError(f"list holds a {type(element).__name__}, not a record")
        for key, value in element.items():
            if not isinstance(key, str):
                raise ValueError("record has a key that is not text")
            if not isinstance(value, PLAIN_TYPES):
                raise ValueError(f"record value of type {type(value).__name__}")
    return obj


def _number(value):
    if value is None or isinstance(value, bool):
        return None if value is None else float(value)
    if isinstance(value, (int, float)):
        return float(value)
    return None


def _text(value):
    return value if isinstance(value, str) else (None if value is None else str(value))


def _review(dump_id: int, record: dict) -> dict:
    """A record as an output row; ``ValueError`` if a column cannot hold its value."""
    row = {"dump_id": dump_id, "error": None}
    for field in ("name", "comment"):
        row[field] = _text(record.get(field))
        try:
            (row[field] or "").encode()
        except UnicodeEncodeError:
            raise ValueError(f"{field} is not valid text") from None
    for field in REVIEW_NUMERIC:
        try:
            row[field] = _number(record.get(field))
        except OverflowError:
            raise ValueError(f"{field} is too large a number") from None
    return row


OUTPUT_ROWS = 10_000

_DTYPES = {"dump_id": "int64", "name": "string", "rating": "float64", "convenience": "float64",
           "security": "float64", "functionality": "float64", "comment": "string",
           "error": "string"}


def _frame(rows: list[dict]) -> pd.DataFrame:
    """Rows as a frame with fixed column types, so all-missing columns keep their type."""
    return pd.DataFrame(rows, columns=list(_DTYPES)).astype(_DTYPES)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decode payloads, yielding at most ``OUTPUT_ROWS`` rows at a time.

    Input batches are bounded in bytes by Spark; output is flushed in chunks so
    a batch of large uploads never becomes one huge frame.
    """
    out = []
    for batch in batches:
        for dump_id, payload in zip(batch["dump_id"], batch["payload"]):
            try:
                rows = [_review(dump_id, r) for r in decode_records(bytes(payload))]
            except ValueError as exc:
                reason = str(exc).encode(errors="replace").decode()
                rows = [{"dump_id": dump_id, "error": reason}]
            for row in rows:
                out.append(row)
                if len(out) >= OUTPUT_ROWS:
                    yield _frame(out)
                    out = []
    if out:
        yield _frame(out)


def decode_review_dumps(dumps: DataFrame) -> DataFrame:
    """Decode ``(dump_id, payload)`` rows into review rows plus error rows.

    Good payloads give one row per record with ``error`` NULL; a bad payload
    gives one row with only ``dump_id`` and ``error`` set.
    """
    return dumps.select("dump_id", "payload").mapInPandas(_decode_batches, DECODED_SCHEMA)


def read_pickle_files(spark: SparkSession, folder: str, glob: str = "*.pkl") -> DataFrame:
    """Uploaded pickle files in ``folder`` as ``(dump_id, path, payload)`` rows.

    ``dump_id`` is a 64-bit hash of the path, stable across reruns.
    """
    check_visible(folder)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.xxhash64("path").alias("dump_id"), "path",
                        F.col("content").alias("payload"))
