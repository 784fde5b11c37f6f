"""Plain-Python restatements of the parsing rules, used as expected results in tests."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

DECIMAL = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
TRACK_KEYS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "instrumentalness",
              "explicit", "loudness"]
TRACK_COLUMNS = ["artist", "song", "duration_ms", "year", "tempo", "genre", "loudness",
                 "instrumentalness", "explicit"]
NUMERIC = ["duration_ms", "year", "tempo", "loudness"]


# A line with "::", without the white space around its key and its value.
PAIR = re.compile(r"^[^\S\n]*(.*?)[^\S\n]*::[^\S\n]*(.*?)[^\S\n]*$", re.MULTILINE)


def parse_blocks(body: bytes) -> list[tuple[int, dict]]:
    """``(place, fields)`` of every block that has fields; ``dict`` keeps the last of a key."""
    text = re.sub("\r\n?", "\n", body.decode("utf-8", errors="ignore"))
    blocks = enumerate(map(PAIR.findall, text.split("=====")), start=1)
    return [(place, dict(pairs)) for place, pairs in blocks if pairs]


def number(text):
    if text is None or not DECIMAL.match(text):
        return None
    value = float(text.strip())
    return value


def read_rows(path: str, columns: list[str] | None = None) -> list[dict]:
    return pq.read_table(path, columns=columns).to_pylist()


def merged_tracks(base: str) -> list[tuple]:
    rows = []
    for r in read_rows(f"{base}/tracks_csv.parquet"):
        if all(r[c] is None or r[c] == "" for c in TRACK_COLUMNS[:7]):
            continue
        rows.append({**r, "instrumentalness": None, "explicit": None})
    for f in read_rows(f"{base}/track_files.parquet"):
        for _, rec in parse_blocks(f["body"]):
            rows.append({k: rec.get(k) for k in TRACK_KEYS})
    out = []
    for r in rows:
        out.append(tuple(number(r[c]) if c in NUMERIC else r[c] for c in TRACK_COLUMNS))
    return out


def isnan(v) -> bool:
    return isinstance(v, float) and math.isnan(v)
