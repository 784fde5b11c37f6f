"""Sorting, top-k, per-group top-k and aligned unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(spec: list[tuple[str, str]]) -> list[Column]:
    """``[("views", "desc"), ("id", "asc")]`` to sort columns; NULLs sort last."""
    cols = []
    for name, direction in spec:
        c = F.col(name)
        cols.append(c.desc_nulls_last() if direction == "desc" else c.asc_nulls_last())
    return cols


def sort_rows(df: DataFrame, spec: list[tuple[str, str]]) -> DataFrame:
    """Sort a whole result (a range-partitioned sort, no single-task step)."""
    return df.orderBy(*_order(spec))


def with_tie_break(df: DataFrame, spec: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """``spec`` followed by every other column ascending, for a reproducible order."""
    named = {name for name, _ in spec}
    return spec + [(c, "asc") for c in df.columns if c not in named]


def top_k(df: DataFrame, spec: list[tuple[str, str]], k: int) -> DataFrame:
    """The first ``k`` rows in ``spec`` order, remaining ties broken by the other columns.

    Planned as TakeOrderedAndProject: every task keeps only its own ``k`` best
    rows, and just those are merged, so the cost is one scan, not a full sort.
    """
    return df.orderBy(*_order(with_tie_break(df, spec))).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], spec: list[tuple[str, str]], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``rank_col``.

    Ties left by ``spec`` are broken by the other columns, ascending.

    A row-number filter lets the optimizer insert a partial per-group limit
    before the shuffle, so each task sends at most ``k`` rows per group and a hot
    group does not land whole in one task.
    """
    spec = with_tie_break(df.drop(*group), spec)
    w = Window.partitionBy(*group).orderBy(*_order(spec))
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
            .where(F.col(rank_col) <= k))


def union_aligned(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Stack frames on ``columns``, padding absent columns with NULL; duplicates stay."""
    out = None
    for df in frames:
        present = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns]
        part = df.select(*present)
        out = part if out is None else out.unionByName(part)
    return out
