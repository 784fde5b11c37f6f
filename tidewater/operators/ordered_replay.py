"""Replaying a log whose methods both add to a column and scale it.

Where adding and scaling mix, their order counts, so one sum or product per name will not
do. But every such change maps a value ``x`` to ``factor * x + offset``, and so do any
number of them in a row. The maps of a name are therefore combined in log order within
stretches of the log, then the stretches of each name are combined. A name that fills the
log is thus worked on by many tasks, and no task holds more than one stretch of it.

All other columns are left to ``tidewater.operators.replay``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import strip_text
from tidewater.operators import replay as rp

# Changes of one name combined by a task; two levels reach logs of 2**40 changes.
STRETCH = 1 << 20

INVENTORY_METHODS = {
    **rp.DEFAULT_METHODS,
    "quantity_add": rp.Change("add", "quantity"),
    "price_abs": rp.Change("add", "price", parse="decimal"),
}


def split_methods(methods: dict[str, rp.Change]) -> tuple[dict, dict[str, dict]]:
    """The methods whose order does not matter, and by column those that add and scale."""
    kinds: dict[str, set] = {}
    for change in methods.values():
        if change.column:
            kinds.setdefault(change.column, set()).add(change.kind)
    mixed = {c for c, found in kinds.items() if found == {"add", "scale"}}
    return ({m: c for m, c in methods.items() if c.column not in mixed},
            {column: {m: c for m, c in methods.items() if c.column == column}
             for column in sorted(mixed)})


def _combined(maps: str) -> Column:
    """All maps of a list, applied in the order of their ``seq``."""
    start = F.struct(F.lit(1.0).alias("factor"), F.lit(0.0).alias("offset"),
                     F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.sort_array(F.collect_list(maps)), start, lambda done, m: F.struct(
        (done["factor"] * m["factor"]).alias("factor"),
        (done["offset"] * m["factor"] + m["offset"]).alias("offset"),
        (done["n"] + m["n"]).alias("n")))


def combined_maps(changes: DataFrame, methods: dict[str, rp.Change]) -> DataFrame:
    """``name, factor, offset, n``: what the ``n`` changes of one column do to its values."""
    method = strip_text("method")
    single = []
    for name, change in methods.items():
        value = rp._PARSERS[change.parser](F.col("param")).cast("double")
        factor, offset = (1.0 + value, F.lit(0.0)) if change.kind == "scale" else (F.lit(1.0), value)
        single.append(F.when((method == name) & value.isNotNull(), F.struct(
            "seq", factor.alias("factor"), offset.alias("offset"), F.lit(1).cast("long").alias("n"))))
    maps = (changes.where(F.col("name").isNotNull())
            .select("name", "seq", F.coalesce(*single).alias("map")).where("map is not null"))
    stretch = F.floor(F.col("seq") / STRETCH).alias("seq")
    parts = maps.groupBy("name", stretch).agg(_combined("map").alias("map")).select(
        "name", F.struct("seq", "map.factor", "map.offset", "map.n").alias("map"))
    return parts.groupBy("name").agg(_combined("map").alias("map")).select("name", "map.*")


def replay(snapshot: DataFrame, changes: DataFrame,
           methods: dict[str, rp.Change] = INVENTORY_METHODS) -> DataFrame:
    """The snapshot after the whole log, as if its changes were applied one by one."""
    plain, mixed = split_methods(methods)
    rows = rp.replay(snapshot, changes, methods=plain)
    columns = rows.columns
    for column, own in mixed.items():
        maps = combined_maps(changes, own)
        changed = F.col(column) * F.col("factor") + F.col("offset")
        rows = rows.join(maps, "name", "left").withColumns({
            column: F.when(F.col("n") > 0, changed).otherwise(F.col(column)),
            "update_count": F.col("update_count") + F.coalesce("n", F.lit(0))}).select(*columns)
    return rows


def bad_params(changes: DataFrame,
               methods: dict[str, rp.Change] = INVENTORY_METHODS) -> DataFrame:
    """Log rows of adding or scaling methods whose parameter does not parse."""
    method, bad = strip_text("method"), F.lit(False)
    for name, change in methods.items():
        if change.kind in ("add", "scale"):
            bad |= (method == name) & rp._PARSERS[change.parser](F.col("param")).isNull()
    return changes.where(bad).select("seq", "name", "method", "param")
