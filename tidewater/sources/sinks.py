"""Report writers.

Large results are written by the distributed writers (Parquet, CSV, JSON
lines). Writers refuse to write into an existing folder rather than replace it;
each run writes its reports to a folder of its own. The document-shaped sinks
(one JSON array, object, map or table document) gather a *reduced* result into
a single value on the executors, so they are meant for reports whose size is
bounded by the report, such as a top-k list or one row per category.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTS = {"ignoreNullFields": "false"}


def write_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """UTF-8 delimited text with a header; quotes are doubled, spaces kept."""
    (df.write
     .option("header", "true").option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line, NULL fields written out."""
    df.write.options(**_JSON_OPTS).json(path)


def _ordered_rows(df: DataFrame, order: list[Column] | None) -> Column:
    """One array value holding every row of ``df`` as a struct, in ``order``."""
    cols = df.columns
    if not order:
        return F.collect_list(F.struct(*cols))
    keys = [f"_k{i}" for i in range(len(order))]
    keyed = F.collect_list(F.struct(
        F.struct(*[o.alias(k) for o, k in zip(order, keys)]).alias("_key"),
        F.struct(*cols).alias("_row")))
    return F.transform(F.array_sort(keyed), lambda e: e["_row"])


def asc_key(c: str) -> Column:
    """Ascending sort key for the document sinks; NULL sorts last."""
    return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))


def desc_key(c: str) -> Column:
    """Descending sort key for the document sinks (numeric columns); NULL sorts last."""
    return F.struct(F.col(c).isNull().alias("n"), (-F.col(c)).alias("v"))


def json_array_document(df: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One row, one column ``json``: the rows of ``df`` as a JSON array."""
    rows = _ordered_rows(df, order)
    return df.agg(F.to_json(rows, _JSON_OPTS).alias("json"))


def json_object_document(df: DataFrame) -> DataFrame:
    """One row per input row, column ``json``: the row as a JSON object."""
    return df.select(F.to_json(F.struct(*df.columns), _JSON_OPTS).alias("json"))


def json_map_document(df: DataFrame, key: str, value: str,
                      order: list[Column] | None = None) -> DataFrame:
    """One row: ``{key value: value value, ...}`` in ``order`` (NULL keys left out)."""
    kept = df.where(F.col(key).isNotNull()).select(key, value)
    rows = _ordered_rows(kept, order)
    entries = F.transform(rows, lambda r: F.struct(r[key].alias("key"), r[value].alias("value")))
    return kept.agg(F.to_json(F.map_from_entries(entries), _JSON_OPTS).alias("json"))


_PANDAS_TYPE = {
    T.StringType: "string", T.LongType: "integer", T.IntegerType: "integer",
    T.DoubleType: "number", T.FloatType: "number", T.BooleanType: "boolean",
    T.DateType: "datetime", T.TimestampType: "datetime",
}


def table_schema(df: DataFrame, primary_key: list[str]) -> dict:
    """The ``schema`` member of a table-form JSON document, from ``df.schema``."""
    fields = [{"name": f.name, "type": _PANDAS_TYPE.get(type(f.dataType), "string")}
              for f in df.schema.fields]
    return {"fields": fields, "primaryKey": primary_key}


def json_table_document(df: DataFrame, primary_key: list[str],
                        order: list[Column] | None = None) -> DataFrame:
    """One row: ``{"schema": {fields, primaryKey}, "data": [rows]}``."""
    schema_json = json.dumps(table_schema(df, primary_key), ensure_ascii=False)
    data = F.to_json(_ordered_rows(df, order), _JSON_OPTS)
    return df.agg(F.format_string('{"schema":%s,"data":%s}', F.lit(schema_json), data)
                  .alias("json"))


def write_document(doc: DataFrame, path: str) -> None:
    """Write a one-column ``json`` document DataFrame as a single text file."""
    doc.coalesce(1).write.text(path)


def json_bundle_parts(parts: dict[str, tuple[DataFrame, list[Column] | None]]) -> DataFrame:
    """One row with one ordered array column per named report."""
    docs = [df.agg(_ordered_rows(df, order).alias(name)).withColumn("_one", F.lit(1))
            for name, (df, order) in parts.items()]
    joined = docs[0]
    for doc in docs[1:]:
        joined = joined.join(doc, "_one")
    return joined.drop("_one")


def write_all(writes: list) -> None:
    """Run independent report writes as concurrent Spark jobs.

    Each write is a callable that starts its own job. Small report jobs leave
    most executors idle when run one after another; submitted from several
    threads they share the cluster. The first error is raised once all have
    finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        futures = [pool.submit(w) for w in writes]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
