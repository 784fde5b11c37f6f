"""Product inventory: replaying the change log and the inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numeric import parse_decimal
from tidewater.functions.text import name_key, strip_text
from tidewater.operators import replay as rp
from tidewater.operators.aggregates import loose_variants, numeric_stats
from tidewater.operators.ordered import running_aggregate
from tidewater.operators.relational import top_k
from tidewater.session import run_folder
from tidewater.sources import sinks
from tidewater.sources.tables import read_table, replace_table


def load_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "inventory")


def load_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "inventory_changes")


def replayed(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.replay(load_snapshot(spark, base_dir), load_changes(spark, base_dir))


# Reports over the replayed inventory ---------------------------------------

def most_updated(inv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows with the most applied changes (name and count only).

    Projecting before ranking lets the optimizer skip every replayed column
    the report does not show.
    """
    return top_k(inv.select("name", "update_count"),
                 [("update_count", "desc"), ("name", "asc")], k)


def category_stats(inv: DataFrame, column: str) -> DataFrame:
    """Per non-NULL category: sum (0 when empty), min, max, mean, count of ``column``."""
    return numeric_stats(inv.where(F.col("category").isNotNull()), column, ["category"],
                         sum_when_empty=0) \
        .select("category", F.col("sum").cast(inv.schema[column].dataType).alias("sum"),
                "min", "max", F.col("mean").cast("double").alias("mean"), "count")


def costly_stocked(inv: DataFrame, min_price: float = 1000, min_quantity: int = 100) -> DataFrame:
    """Replayed rows priced above ``min_price`` with more than ``min_quantity`` units."""
    return inv.where((F.col("price") > min_price) & (F.col("quantity") > min_quantity))


def value_by_city(inv: DataFrame) -> DataFrame:
    """Per city of origin: rows, available rows and the stock value price x quantity."""
    value = F.when(F.col("price").isNotNull() & F.col("quantity").isNotNull(),
                   F.col("price") * F.col("quantity"))
    return inv.groupBy("fromCity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("isAvailable")).alias("available_rows"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("stock_value"))


# Reports over the log --------------------------------------------------------

def changes_by_method(changes: DataFrame) -> DataFrame:
    """Per method text as stored: whether the replay handles it, rows and distinct names."""
    handled = F.when(F.col("method").isNotNull(),
                     strip_text(F.col("method")).isin(*rp.HANDLED_METHODS))
    return changes.groupBy("method").agg(
        F.first(handled).alias("handled"),
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("name").alias("names"))


def distinct_names_approx(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per method: exact row count and a HyperLogLog estimate of distinct names."""
    return changes.groupBy("method").agg(
        F.count(F.lit(1)).alias("changes"),
        F.approx_count_distinct("name", rsd).alias("names"))


def changes_per_name(changes: DataFrame) -> DataFrame:
    """Per product name: log rows, and how many the replay applies, removes or ignores."""
    m = strip_text(F.col("method"))
    applied = F.coalesce(m.isin(*rp.COUNTED_METHODS), F.lit(False))
    removes = F.coalesce(m == rp.REMOVE_METHOD, F.lit(False))
    return (changes.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("changes"), F.count_if(applied).alias("applied"),
        F.count_if(removes).alias("removes"),
        F.count_if(~applied & ~removes).alias("ignored")))


def unknown_changes(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Change names that match no snapshot name exactly, with their counts and seq range."""
    per_name = (changes.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.count(F.lit(1)).alias("changes"), F.min("seq").alias("first_seq"),
                     F.max("seq").alias("last_seq")))
    return per_name.join(snapshot.select("name").distinct(), "name", "left_anti")


def name_variants(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Change names with no exact inventory match that match one loosely.

    Loosely means ignoring case, surrounding white space and Unicode form.

    One row per (change name, inventory name) pair with the change name's log
    rows, to repair names that the replay would otherwise ignore.
    """
    unknown = unknown_changes(changes, snapshot).select("name", "changes")
    names = snapshot.select(F.col("name").alias("inventory_name")).distinct()
    return (unknown.withColumn("_k", name_key("name"))
            .join(names.withColumn("_k", name_key("inventory_name")), "_k")
            .select("name", "inventory_name", "changes"))


def removed_names(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Names a ``remove`` deletes, with the snapshot rows dropped and the first remove seq."""
    removals = (changes.where(F.col("name").isNotNull()
                              & (strip_text(F.col("method")) == rp.REMOVE_METHOD))
                .groupBy("name").agg(F.min("seq").alias("first_remove_seq")))
    rows = snapshot.groupBy("name").agg(F.count(F.lit(1)).alias("rows_removed"))
    return removals.join(rows, "name").select("name", "rows_removed", "first_remove_seq")


def price_path(changes: DataFrame) -> DataFrame:
    """Running price factor per name after each parsable ``price_percent`` row."""
    rates = (changes.where(F.col("name").isNotNull()
                           & (strip_text(F.col("method")) == rp.PRICE_METHOD))
             .select("name", "seq", parse_decimal(F.col("param")).alias("rate"))
             .where(F.col("rate").isNotNull())
             .withColumn("growth", F.col("rate") + F.lit(1.0)))
    path = running_aggregate(rates, "seq", "growth", "product", "factor", keys=["name"])
    return path.select("name", "seq", "rate", "factor")


def late_rows(changes: DataFrame) -> DataFrame:
    """Rows logged earlier than the latest ``logged_at`` of any row before them."""
    timed = changes.where(F.col("logged_at").isNotNull()).select("seq", "logged_at")
    prior = running_aggregate(timed, "seq", "logged_at", "max", "prior_max", inclusive=False)
    lateness = (F.unix_micros(F.col("prior_max")) - F.unix_micros(F.col("logged_at"))) / 1e6
    return (prior.where(F.col("logged_at") < F.col("prior_max"))
            .select("seq", "logged_at", lateness.cast("double").alias("lateness_seconds")))


def change_impact(snapshot: DataFrame, after: DataFrame) -> DataFrame:
    """Per snapshot name: rows, quantity sum and mean price before and after the replay."""
    before = snapshot.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows_before"), F.sum("quantity").alias("qty_before"),
        F.avg("price").alias("price_before"))
    later = after.groupBy("name").agg(
        F.count(F.lit(1)).alias("rows_after"), F.sum("quantity").alias("qty_after"),
        F.avg("price").alias("price_after"))
    return (before.join(later, "name", "left")
            .select("name", "rows_before",
                    F.coalesce(F.col("rows_after"), F.lit(0)).cast("long").alias("rows_after"),
                    F.col("qty_before").cast("long").alias("qty_before"),
                    F.col("qty_after").cast("long").alias("qty_after"),
                    "price_before", "price_after"))


def midpoint_seq(changes: DataFrame) -> DataFrame:
    """One row, ``upto``: the sequence number halfway between the first and last."""
    return changes.agg(((F.min("seq") + F.max("seq")) / 2).cast("long").alias("upto"))


def as_of(snapshot: DataFrame, changes: DataFrame, upto_seq=None) -> DataFrame:
    """The inventory after the changes with ``seq <= upto_seq`` (default: the midpoint)."""
    if upto_seq is None:
        bound = F.broadcast(midpoint_seq(changes))  # a single row
        prefix = changes.join(bound, F.col("seq") <= F.col("upto")).drop("upto")
        return rp.replay(snapshot, prefix)
    return rp.replay(snapshot, changes, upto_seq)


# Entry points over the stored tables ---------------------------------------

def inventory_most_updated(spark: SparkSession, base_dir: str) -> DataFrame:
    return most_updated(replayed(spark, base_dir))


def inventory_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_stats(replayed(spark, base_dir), "price")


def inventory_quantity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_stats(replayed(spark, base_dir), "quantity")


def inventory_costly_stocked(spark: SparkSession, base_dir: str) -> DataFrame:
    return costly_stocked(replayed(spark, base_dir))


def inventory_value_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    return value_by_city(replayed(spark, base_dir))


def inventory_changes_by_method(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes_by_method(load_changes(spark, base_dir))


def inventory_changes_distinct_names_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_names_approx(load_changes(spark, base_dir))


def inventory_changes_per_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return changes_per_name(load_changes(spark, base_dir))


def inventory_unknown_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return unknown_changes(load_changes(spark, base_dir), load_snapshot(spark, base_dir))


def inventory_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    return name_variants(load_changes(spark, base_dir), load_snapshot(spark, base_dir))


def inventory_category_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category spellings that differ only in case, spaces or Unicode form."""
    return loose_variants(load_snapshot(spark, base_dir), "category", name_key("category"))


def inventory_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    return removed_names(load_changes(spark, base_dir), load_snapshot(spark, base_dir))


def inventory_price_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_path(load_changes(spark, base_dir))


def inventory_bad_params(spark: SparkSession, base_dir: str) -> DataFrame:
    return rp.bad_params(load_changes(spark, base_dir))


def inventory_changes_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_rows(load_changes(spark, base_dir))


def inventory_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = load_snapshot(spark, base_dir)
    return change_impact(snapshot, rp.replay(snapshot, load_changes(spark, base_dir)))


def inventory_as_of(spark: SparkSession, base_dir: str, upto_seq=None) -> DataFrame:
    return as_of(load_snapshot(spark, base_dir), load_changes(spark, base_dir), upto_seq)


def replay_job(snapshot: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """The inventory job: quarantine bad parameters, persist the replay, write four reports."""
    table = replace_table(rp.replay(snapshot, changes), f"{out_dir}/inventory")

    def stats(column):
        return lambda: sinks.write_document(
            sinks.json_table_document(category_stats(table, column), ["category"],
                                      [sinks.asc_key("category")]),
            f"{out_dir}/reports/{column}_stats")

    sinks.write_all([
        lambda: sinks.write_json_lines(rp.bad_params(changes), f"{out_dir}/quarantine"),
        lambda: sinks.write_json_lines(most_updated(table), f"{out_dir}/reports/most_updated"),
        stats("price"), stats("quantity"),
        lambda: sinks.write_json_lines(costly_stocked(table),
                                       f"{out_dir}/reports/costly_stocked"),
    ])
    return table


def inventory_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_job(load_snapshot(spark, base_dir), load_changes(spark, base_dir),
                      run_folder(spark, "inventory_replay"))


# Check SQL (DuckDB dialect) over the raw tables ----------------------------
# The replay here folds each name's rates in log order starting from the price,
# as a sequential reading of the log would.

_TYPED_LOG_SQL = r"""
typed AS (
  SELECT seq, name, method, trim(method) AS op, param,
         CASE WHEN trim(method) = 'quantity_sub' AND regexp_matches(param, '^\s*[+-]?\d+\s*$')
              THEN CAST(regexp_replace(param, '^\s+|\s+$', '', 'g') AS BIGINT) END AS qty,
         CASE WHEN trim(method) = 'price_percent'
                   AND regexp_matches(param, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN CAST(regexp_replace(param, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rate,
         CASE WHEN trim(method) = 'available'
              THEN coalesce(lower(regexp_replace(param, '^\s+|\s+$', '', 'g')) = 'true', false)
              END AS flag
  FROM log
)"""

_REPLAY_SQL = "WITH log AS (SELECT * FROM inventory_changes),\n" + _TYPED_LOG_SQL + """,
summary AS (
  SELECT name,
         bool_or(op = 'remove') AS removed,
         sum(qty) AS qty_delta,
         list(rate ORDER BY seq) FILTER (WHERE rate IS NOT NULL) AS rates,
         arg_max(flag, seq) FILTER (WHERE flag IS NOT NULL) AS last_flag,
         count(*) FILTER (WHERE qty IS NOT NULL OR rate IS NOT NULL OR op = 'available')
           AS changes
  FROM typed WHERE name IS NOT NULL GROUP BY name
),
replayed AS (
  SELECT i.name,
         CASE WHEN s.rates IS NULL OR len(s.rates) = 0 THEN i.price
              ELSE list_reduce(list_prepend(i.price, s.rates), lambda p, r: p * (1 + r)) END
           AS price,
         CAST(i.quantity + coalesce(s.qty_delta, 0) AS BIGINT) AS quantity,
         i.category, i.fromCity,
         coalesce(s.last_flag, i.isAvailable) AS isAvailable,
         i.views,
         CAST(coalesce(s.changes, 0) AS BIGINT) AS update_count
  FROM inventory i LEFT JOIN summary s ON i.name = s.name
  WHERE NOT coalesce(s.removed, false)
)
"""

INVENTORY_REPLAY_SQL = _REPLAY_SQL + "SELECT * FROM replayed"

INVENTORY_MOST_UPDATED_SQL = _REPLAY_SQL + """
SELECT name, update_count FROM replayed ORDER BY update_count DESC, name ASC LIMIT 10
"""

INVENTORY_PRICE_STATS_SQL = _REPLAY_SQL + """
SELECT category, coalesce(sum(price), 0) AS "sum", min(price) AS "min", max(price) AS "max",
       avg(price) AS mean, count(price) AS "count"
FROM replayed WHERE category IS NOT NULL GROUP BY category
"""

INVENTORY_QUANTITY_STATS_SQL = _REPLAY_SQL + """
SELECT category, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS "sum", min(quantity) AS "min",
       max(quantity) AS "max", avg(quantity) AS mean, count(quantity) AS "count"
FROM replayed WHERE category IS NOT NULL GROUP BY category
"""

INVENTORY_COSTLY_STOCKED_SQL = _REPLAY_SQL + """
SELECT * FROM replayed WHERE price > 1000 AND quantity > 100
"""

INVENTORY_VALUE_BY_CITY_SQL = _REPLAY_SQL + """
SELECT fromCity, count(*) AS "rows", count(*) FILTER (WHERE isAvailable) AS available_rows,
       coalesce(sum(price * quantity), 0) AS stock_value
FROM replayed GROUP BY fromCity
"""

INVENTORY_CHANGE_IMPACT_SQL = _REPLAY_SQL + """,
before AS (SELECT name, count(*) AS rows_before, CAST(sum(quantity) AS BIGINT) AS qty_before,
                  avg(price) AS price_before FROM inventory GROUP BY name),
after AS (SELECT name, count(*) AS rows_after, CAST(sum(quantity) AS BIGINT) AS qty_after,
                 avg(price) AS price_after FROM replayed GROUP BY name)
SELECT b.name, b.rows_before, coalesce(a.rows_after, 0) AS rows_after, b.qty_before,
       a.qty_after, b.price_before, a.price_after
FROM before b LEFT JOIN after a ON a.name = b.name
"""

INVENTORY_AS_OF_SQL = _REPLAY_SQL.replace(
    "WITH log AS (SELECT * FROM inventory_changes)",
    "WITH log AS (SELECT * FROM inventory_changes WHERE seq <= "
    "(SELECT CAST((min(seq) + max(seq)) / 2 AS BIGINT) FROM inventory_changes))") \
    + "SELECT * FROM replayed"

INVENTORY_CHANGES_BY_METHOD_SQL = """
SELECT method,
       CASE WHEN method IS NULL THEN NULL
            ELSE trim(method) IN ('quantity_sub', 'price_percent', 'available', 'remove') END
         AS handled,
       count(*) AS changes, count(DISTINCT name) AS names
FROM inventory_changes GROUP BY method
"""

INVENTORY_CHANGES_PER_NAME_SQL = """
SELECT name, count(*) AS changes,
       count(*) FILTER (WHERE trim(method) IN ('quantity_sub', 'price_percent', 'available'))
         AS applied,
       count(*) FILTER (WHERE trim(method) = 'remove') AS removes,
       count(*) FILTER (WHERE method IS NULL OR trim(method) NOT IN
                        ('quantity_sub', 'price_percent', 'available', 'remove')) AS ignored
FROM inventory_changes WHERE name IS NOT NULL GROUP BY name
"""

INVENTORY_UNKNOWN_CHANGES_SQL = """
SELECT name, count(*) AS changes, min(seq) AS first_seq, max(seq) AS last_seq
FROM inventory_changes c
WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.name = c.name)
GROUP BY name
"""

INVENTORY_REMOVED_SQL = """
SELECT r.name, i.rows_removed, r.first_remove_seq
FROM (SELECT name, min(seq) AS first_remove_seq FROM inventory_changes
      WHERE name IS NOT NULL AND trim(method) = 'remove' GROUP BY name) r
JOIN (SELECT name, count(*) AS rows_removed FROM inventory GROUP BY name) i ON i.name = r.name
"""

INVENTORY_BAD_PARAMS_SQL = "WITH log AS (SELECT * FROM inventory_changes),\n" \
    + _TYPED_LOG_SQL + """
SELECT seq, name, method, param FROM typed
WHERE (op = 'quantity_sub' AND qty IS NULL) OR (op = 'price_percent' AND rate IS NULL)
"""

INVENTORY_PRICE_PATH_SQL = "WITH log AS (SELECT * FROM inventory_changes),\n" \
    + _TYPED_LOG_SQL + """
SELECT name, seq, rate,
       product(1 + rate) OVER (PARTITION BY name ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS factor
FROM typed WHERE name IS NOT NULL AND op = 'price_percent' AND rate IS NOT NULL
"""

INVENTORY_CHANGES_LATE_ROWS_SQL = """
SELECT seq, timezone('UTC', logged_at) AS logged_at,
       (epoch_us(prior_max) - epoch_us(logged_at)) / 1e6 AS lateness_seconds
FROM (SELECT seq, logged_at,
             max(logged_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS prior_max
      FROM inventory_changes WHERE logged_at IS NOT NULL)
WHERE logged_at < prior_max
"""

INVENTORY_NAME_VARIANTS_SQL = r"""
WITH unknown AS (
  SELECT name, count(*) AS changes FROM inventory_changes c
  WHERE name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM inventory i WHERE i.name = c.name)
  GROUP BY name),
names AS (SELECT DISTINCT name AS inventory_name FROM inventory)
SELECT u.name, n.inventory_name, u.changes FROM unknown u JOIN names n
  ON lower(regexp_replace(nfc_normalize(u.name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
   = lower(regexp_replace(nfc_normalize(n.inventory_name), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
"""

INVENTORY_CATEGORY_VARIANTS_SQL = r"""
WITH spellings AS (
  SELECT category AS value, count(*) AS "rows",
         lower(regexp_replace(nfc_normalize(category), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS key
  FROM inventory WHERE category IS NOT NULL GROUP BY category)
SELECT key, value, "rows", count(*) OVER (PARTITION BY key) AS spellings FROM spellings
QUALIFY count(*) OVER (PARTITION BY key) > 1
"""
