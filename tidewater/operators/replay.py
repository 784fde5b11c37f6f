"""Applying an ordered change log to a table of rows, set-based.

The log holds ``(seq, name, method, param)`` rows. Each handled method touches
its own column with an operation whose effect does not depend on where other
methods stand in the log:

* ``quantity_sub``  adds its integer parameter to ``quantity``;
* ``price_percent`` multiplies ``price`` by ``1 + rate``;
* ``available``     sets ``isAvailable``; the last one in log order wins;
* ``remove``        deletes every row with the name, wherever it stands.

The mapping from method to column and kind is an argument (``methods``),
defaulting to the four methods above. So the replay is one aggregation of the
log per name (sums, products, a max-by-seq and counts, all computed partially
before the shuffle, so a name with a third of the log costs one partial row per
task) followed by one join to the rows. Rows sharing a name receive the same
changes and stay separate. Unknown methods, NULL names or methods, and
parameters that do not parse change nothing and are not counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numeric import parse_decimal, parse_integer
from tidewater.functions.text import parse_flag, strip_text

QUANTITY_METHOD = "quantity_sub"
PRICE_METHOD = "price_percent"
FLAG_METHOD = "available"
REMOVE_METHOD = "remove"
HANDLED_METHODS = (QUANTITY_METHOD, PRICE_METHOD, FLAG_METHOD, REMOVE_METHOD)
COUNTED_METHODS = (QUANTITY_METHOD, PRICE_METHOD, FLAG_METHOD)

INVENTORY_COLUMNS = ["name", "price", "quantity", "category", "fromCity", "isAvailable", "views"]

KINDS = ("add", "scale", "set", "delete")
_PARSERS = {"integer": parse_integer, "decimal": parse_decimal, "flag": parse_flag,
            "text": strip_text}
_PARSED_TYPE = {"integer": "long", "decimal": "double", "flag": "boolean", "text": "string"}
_DEFAULT_PARSE = {"add": "integer", "scale": "decimal", "set": "flag"}


@dataclass(frozen=True)
class Change:
    """What one log method does to a row.

    ``kind`` is ``add`` (add the parameter to ``column``), ``scale`` (multiply
    ``column`` by 1 + parameter), ``set`` (the last value in log order wins) or
    ``delete`` (remove every row with the name). ``parse`` reads the parameter
    (``integer``, ``decimal``, ``flag`` or ``text``); by default integers are
    added, decimals scale and flags are set.
    """

    kind: str
    column: str | None = None
    parse: str | None = None

    @property
    def parser(self) -> str:
        return self.parse or _DEFAULT_PARSE.get(self.kind, "text")


# The inventory log's methods.
DEFAULT_METHODS = {
    QUANTITY_METHOD: Change("add", "quantity"),
    PRICE_METHOD: Change("scale", "price"),
    FLAG_METHOD: Change("set", "isAvailable"),
    REMOVE_METHOD: Change("delete"),
}


def check_methods(methods: dict[str, Change]) -> dict[str, list[str]]:
    """Columns touched, each with its methods; rejects mappings that would not commute.

    Methods acting on one column must share one kind and one parser: adding
    and scaling the same column, say, would give a result that depends on
    their order in the log, which one aggregation per name cannot reproduce.
    """
    by_column: dict[str, list[str]] = {}
    seen: dict[str, tuple[str, str]] = {}
    for method, change in methods.items():
        if change.kind not in KINDS:
            raise ValueError(f"unknown change kind {change.kind!r} for {method!r}")
        if change.kind == "delete":
            continue
        if change.column is None:
            raise ValueError(f"method {method!r} needs a column")
        shape = (change.kind, change.parser)
        if seen.setdefault(change.column, shape) != shape:
            raise ValueError(f"column {change.column!r} is changed in two ways "
                             f"({seen[change.column]} and {shape}); their order would matter")
        by_column.setdefault(change.column, []).append(method)
    return by_column


def _column_kind(methods: dict[str, Change], column: str) -> Change:
    return next(c for c in methods.values() if c.column == column)


def interpret_log(changes: DataFrame, methods: dict[str, Change] = DEFAULT_METHODS) -> DataFrame:
    """Per log row: the trimmed method and the typed effect on each changed column."""
    by_column = check_methods(methods)
    op = strip_text(F.col("method"))
    effects, parsed_ok = {}, []
    for column, names in by_column.items():
        change = _column_kind(methods, column)
        applies = op.isin(*names)
        value = F.when(applies, _PARSERS[change.parser](F.col("param")))
        effects[f"v__{column}"] = value
        if change.kind == "set":
            effects[f"at__{column}"] = F.when(applies, F.col("seq"))
            parsed_ok.append(F.coalesce(applies, F.lit(False)))
        else:
            parsed_ok.append(value.isNotNull())
    deletes = [m for m, c in methods.items() if c.kind == "delete"]
    counted = F.lit(False)
    for ok in parsed_ok:
        counted = counted | ok
    return changes.select(
        "seq", "name", "method", "param", op.alias("op"),
        *[e.alias(n) for n, e in effects.items()],
        counted.alias("counted"),
        F.coalesce(op.isin(*deletes), F.lit(False)).alias("removes"),
    )


def bad_params(changes: DataFrame, methods: dict[str, Change] = DEFAULT_METHODS) -> DataFrame:
    """Log rows of adding or scaling methods whose parameter does not parse."""
    it = interpret_log(changes, methods)
    bad = F.lit(False)
    for column, names in check_methods(methods).items():
        if _column_kind(methods, column).kind in ("add", "scale"):
            bad = bad | (F.col("op").isin(*names) & F.col(f"v__{column}").isNull())
    return it.where(bad).select("seq", "name", "method", "param")


def summary_schema(methods: dict[str, Change] = DEFAULT_METHODS) -> str:
    """DDL of ``summarize_log``'s result, for storing and reading summaries."""
    parts = ["name string", "removed boolean"]
    for column in check_methods(methods):
        change = _column_kind(methods, column)
        if change.kind == "add":
            parts.append(f"add__{column} {_PARSED_TYPE[change.parser]}")
        elif change.kind == "scale":
            parts += [f"scale__{column} double", f"n__{column} long"]
        else:
            parts += [f"set__{column} {_PARSED_TYPE[change.parser]}", f"n__{column} long"]
    return ", ".join(parts + ["changes long"])


def summarize_log(changes: DataFrame, methods: dict[str, Change] = DEFAULT_METHODS) -> DataFrame:
    """One row per name: the net effect of all its changes.

    Every aggregate is computed partially before the shuffle: sums, products,
    counts, a flag and the value with the latest ``seq``.
    """
    it = interpret_log(changes, methods).where(F.col("name").isNotNull())
    aggs = [F.bool_or("removes").alias("removed")]
    for column in check_methods(methods):
        change, v = _column_kind(methods, column), F.col(f"v__{column}")
        if change.kind == "add":
            aggs.append(F.sum(v).alias(f"add__{column}"))
        elif change.kind == "scale":
            aggs += [F.product(v + F.lit(1.0)).alias(f"scale__{column}"),
                     F.count(v).alias(f"n__{column}")]
        else:
            at = F.col(f"at__{column}")
            aggs += [F.max_by(v, at).alias(f"set__{column}"), F.count(at).alias(f"n__{column}")]
    aggs.append(F.count_if("counted").alias("changes"))
    return it.groupBy("name").agg(*aggs)


def apply_summary(rows: DataFrame, summary: DataFrame,
                  methods: dict[str, Change] = DEFAULT_METHODS) -> DataFrame:
    """Apply a per-name summary to rows carrying ``update_count``; drop removed names."""
    changed = check_methods(methods)
    s = summary.select(*[F.col(c).alias(f"__{c}") if c != "name" else F.col(c)
                         for c in summary.columns])
    joined = rows.join(s, "name", "left").where(~F.coalesce(F.col("__removed"), F.lit(False)))
    out = []
    for c in rows.columns:
        col, dtype = F.col(c), rows.schema[c].dataType
        if c == "update_count":
            col = (col + F.coalesce(F.col("__changes"), F.lit(0))).cast("long")
        elif c in changed:
            kind = _column_kind(methods, c).kind
            if kind == "add":
                col = (col + F.coalesce(F.col(f"__add__{c}"), F.lit(0))).cast(dtype)
            elif kind == "scale":
                factor = F.when(F.col(f"__n__{c}") > 0, F.col(f"__scale__{c}"))
                col = col * F.coalesce(factor, F.lit(1.0))
            else:
                col = F.when(F.col(f"__n__{c}") > 0, F.col(f"__set__{c}").cast(dtype)) \
                    .otherwise(col)
        out.append(col.alias(c))
    return joined.select(*out)


def start_state(snapshot: DataFrame, columns: list[str] = INVENTORY_COLUMNS) -> DataFrame:
    """Snapshot rows with ``update_count`` 0."""
    return snapshot.select(*columns).withColumn("update_count", F.lit(0).cast("long"))


def replay(snapshot: DataFrame, changes: DataFrame, upto_seq=None,
           methods: dict[str, Change] = DEFAULT_METHODS) -> DataFrame:
    """The snapshot after the whole log (or after changes with ``seq <= upto_seq``)."""
    if upto_seq is not None:
        changes = changes.where(F.col("seq") <= upto_seq)
    return apply_summary(start_state(snapshot), summarize_log(changes, methods), methods)


def resume(state: DataFrame, changes: DataFrame, after_seq,
           methods: dict[str, Change] = DEFAULT_METHODS) -> DataFrame:
    """Apply only the changes with ``seq > after_seq`` to a saved replay state."""
    return apply_summary(state, summarize_log(changes.where(F.col("seq") > after_seq), methods),
                         methods)
