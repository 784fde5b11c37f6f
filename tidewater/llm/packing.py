"""Packing documents into fixed-length training sequences with bounded memory.

Every task keeps a fixed number of open windows. A document's full windows leave
at once; its rest goes to the open window it fits best (least room left over).
When it fits none, the fullest open window is closed and a new one opened. The
windows still open when a task ends are merged in a second step, which moves only
those leftovers: at most ``open_windows`` of them for each task of the first step.

A null text counts as empty and still yields its end token. Repeated rows are
packed once each, and an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tokens import encode
from tidewater.session import stage

PIECES = ("doc_id long, start long, length long, doc_tokens long, ids binary, "
          "sequence_id long, offset long, open boolean")
MERGED = "sequence_id long, merged_id long, shift long"
TASKS_PER_MERGE = 64


class OpenWindows:
    """The open windows of one task: how full each is, and which sequence it becomes."""

    def __init__(self, size: int, count: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.fill = np.full(count, size, dtype=np.int64)  # a full window takes nothing
        self.ids = np.full(count, -1, dtype=np.int64)

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece shorter than a window."""
        room = self.size - self.fill - length
        best = int(np.where(room >= 0, room, self.size + 1).argmin())
        if room[best] < 0:
            best = int(self.fill.argmax())  # closes the fullest
            self.ids[best], self.fill[best] = self.new_id(), 0
        offset = int(self.fill[best])
        self.fill[best] += length
        return int(self.ids[best]), offset


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, open_windows: int = 256) -> DataFrame:
    """One row per piece: its document, its token ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit integers. ``start`` counts the
    document's tokens before the piece, ``offset`` the sequence's.
    """
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        windows = OpenWindows(size, open_windows, TaskContext.get().partitionId() << 36)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encode(batch["text"], tokenizer)):
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    at = ((windows.new_id(), 0) if len(piece) == size
                          else windows.place(len(piece)))
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), *at))
                if len(rows) >= 4096:
                    yield frame(rows)
                    rows = []
            if rows:
                yield frame(rows)
        left = windows.ids[windows.ids >= 0]
        # one marker without tokens for each window still open
        yield frame([(None, 0, 0, 0, b"", int(i), int(f)) for i, f in
                     zip(left, windows.fill[windows.ids >= 0])], is_open=True)

    def frame(rows: list[tuple], is_open: bool = False) -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids",
                                           "sequence_id", "offset"])
        made["doc_id"] = made["doc_id"].astype("Int64")
        return made.assign(open=is_open)

    placed = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
                   .mapInPandas(place, PIECES), "packed-pieces")
    moves = merge_leftovers(placed.where("open"), size)
    pieces = placed.where("not open").drop("open")
    # A few bytes for each leftover window are copied to all tasks, so the ids stay in place.
    return (pieces.join(F.broadcast(moves), "sequence_id", "left")
            .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
            .withColumn("sequence_id", F.coalesce("merged_id", "sequence_id"))
            .drop("merged_id", "shift"))


def merge_leftovers(left: DataFrame, size: int) -> DataFrame:
    """Where each leftover window goes: the sequence that takes it, and its shift there.

    The leftovers of ``TASKS_PER_MERGE`` tasks meet in one group, fullest first.
    """
    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["offset", "sequence_id"], ascending=[False, True])
        windows = OpenWindows(size, len(group), 0)
        owner: dict[int, int] = {}
        rows = []
        for sequence, fill in zip(group["sequence_id"], group["offset"]):
            if fill < size:
                new, shift = windows.place(int(fill))
            else:
                new, shift = windows.new_id(), 0
            rows.append((sequence, owner.setdefault(new, sequence), shift))
        return pd.DataFrame(rows, columns=["sequence_id", "merged_id", "shift"])

    tasks = F.shiftright("sequence_id", 36)
    return (left.select("sequence_id", "offset",
                        F.floor(tasks / TASKS_PER_MERGE).alias("tasks"))
            .groupBy("tasks").applyInPandas(merge, MERGED))
