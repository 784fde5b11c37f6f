"""Stock over time: full replays, daily levels, shortages and sizes of changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.numeric import parse_decimal, parse_integer
from tidewater.functions.text import strip_text
from tidewater.operators import ordered_replay
from tidewater.operators import replay as rp
from tidewater.operators.ordered import running_aggregate
from tidewater.plans.inventory import load_changes, load_snapshot
from tidewater.session import run_folder, stage
from tidewater.sources import sinks
from tidewater.sources.tables import replace_table

STOCK_METHODS = ("quantity_sub", "quantity_add")
SIZED_METHODS = ("quantity_sub", "quantity_add", "price_percent", "price_abs")
DAY_MICROS = 86_400_000_000


def utc_day(moment: Column) -> Column:
    """The calendar day in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / DAY_MICROS).cast("int"))


def replay_all_job(snapshot: DataFrame, changes: DataFrame, out_dir: str) -> DataFrame:
    """Replay every method of the log, persist the result and quarantine bad parameters."""
    sinks.write_json_lines(ordered_replay.bad_params(changes), f"{out_dir}/quarantine")
    return replace_table(ordered_replay.replay(snapshot, changes), f"{out_dir}/inventory")


def daily_stock(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows, quantity and stock value per category at the end of each day of the log.

    Products share their changes by name, so per name and category a few sums of the
    snapshot say what any change makes of them. Each name adds a row only for days on which
    it changes, holding the difference it makes; running sums over the days of a category
    give the levels, and days without a change repeat the day before.
    """
    price, quantity = F.col("price"), F.col("quantity")
    held = snapshot.where("category is not null").groupBy("name", "category").agg(
        F.count(F.lit(1)).alias("rows"), F.count("quantity").alias("counted"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.count(price * quantity).alias("valued"),
        F.coalesce(F.sum(F.when(quantity.isNotNull(), price)), F.lit(0.0)).alias("prices"),
        F.coalesce(F.sum(price * quantity), F.lit(0.0)).alias("value"))
    first, last = (F.lit(day).cast("date") for day in changes.agg(
        F.min(utc_day(F.col("logged_at"))), F.max(utc_day(F.col("logged_at")))).first())
    # changes without a time count from the first day on
    daily = (rp.interpret_log(changes.withColumn("seq", F.coalesce(
        F.datediff(utc_day(F.col("logged_at")), first), F.lit(0))))
        .where("name is not null").groupBy("name", F.col("seq").alias("day")).agg(
            F.coalesce(F.sum("v__quantity"), F.lit(0)).alias("added"),
            F.coalesce(F.product(F.col("v__price") + 1.0), F.lit(1.0)).alias("factor"),
            F.bool_or("removes").alias("removes")))
    so_far = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    states = daily.select("name", "day", F.sum("added").over(so_far).alias("added"),
                          F.product("factor").over(so_far).alias("factor"),
                          F.max("removes").over(so_far).alias("gone"))
    measures = {
        "rows": F.col("rows"), "valued": F.col("valued"),
        "quantity": F.col("quantity") + F.col("counted") * F.col("added"),
        "value": F.col("factor") * (F.col("value") + F.col("prices") * F.col("added"))}
    after = states.join(held, "name").select("name", "category", "day", *[
        F.when(F.col("gone"), F.lit(0)).otherwise(m).alias(c) for c, m in measures.items()])
    start = held.select("name", "category", F.lit(-1).alias("day"), *measures)
    earlier = Window.partitionBy("name", "category").orderBy("day")
    steps = start.unionByName(after).select(
        "category", F.greatest("day", F.lit(0)).alias("day"),
        *[(F.col(c) - F.coalesce(F.lag(c).over(earlier), F.lit(0))).alias(c) for c in measures])
    levels = steps.groupBy("category", "day").agg(*[F.sum(c).alias(c) for c in measures])
    days = Window.partitionBy("category").orderBy("day")
    running = days.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.lead("day").over(days) - 1, F.datediff(last, first))
    lasting = levels.select("category", "day", until.alias("until"),
                            *[F.sum(c).over(running).alias(c) for c in measures])
    filled = lasting.where("rows > 0").withColumn("day", F.explode(F.sequence("day", "until")))
    return filled.select(
        F.date_add(first, F.col("day")).alias("day"), "category", "rows",
        F.col("quantity").cast("long").alias("quantity"),
        F.when(F.col("valued") > 0, F.col("value")).otherwise(F.lit(0.0)).alias("stock_value"))


def shortages(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every longest stretch of the log in which a product had no stock left.

    Levels are running sums in log order, worked out stretch by stretch, so a product that
    fills the log is not one task. A product without changes can still have been short from
    the start.
    """
    stock = (snapshot.groupBy("name").agg(F.sum("quantity").cast("long").alias("opening"),
                                          F.count("quantity").alias("rows"))
             .where("name is not null and rows > 0"))
    method = strip_text("method")
    log = changes.where("name is not null").select(
        "name", "seq", "logged_at", (method == rp.REMOVE_METHOD).alias("removes"),
        F.when(method.isin(*STOCK_METHODS), parse_integer("param")).alias("change"))
    end = log.where("removes").groupBy("name").agg(F.min("seq").alias("removed_at"))
    log = (log.where("removes or change is not null").join(end, "name", "left")
           .where("removed_at is null or seq < removed_at or seq = removed_at and removes")
           .drop("removed_at").join(stock, "name"))
    moved = log.withColumn("change", F.coalesce(F.col("change") * F.col("rows"), F.lit(0)))
    level = running_aggregate(moved, "seq", "change", "sum", "total", keys=["name"]).withColumn(
        "level", F.col("opening") + F.col("total"))
    before = F.col("level") - F.col("change")
    marked = level.withColumn("starts", ((before > 0) & (F.col("level") <= 0)).cast("long")) \
        .withColumn("ends", (before <= 0) & ((F.col("level") > 0) | F.col("removes"))) \
        .where((F.col("level") <= 0) | F.col("ends"))
    numbered = running_aggregate(stage(marked, "stock-levels"), "seq", "starts", "sum", "shortage",
                                 keys=["name"])
    lowest = F.when(~F.col("ends") | F.col("removes"), F.col("level"))
    at_start = F.when(F.col("starts") == 1, F.struct("seq", "logged_at"))
    at_end = F.when(F.col("ends"), F.struct("seq", "logged_at"))
    during = numbered.select("name", "shortage", at_start.alias("start"), at_end.alias("end"),
                             lowest.alias("level"))
    opening = stock.where("opening <= 0").select(
        "name", F.lit(0).cast("long").alias("shortage"), F.col("opening").alias("level"))
    found = (during.unionByName(opening, allowMissingColumns=True).groupBy("name", "shortage")
             .agg(F.min("start").alias("start"), F.min("end").alias("end"),
                  F.min("level").alias("lowest")))
    return found.select(
        "name", F.col("start.seq").alias("start_seq"), F.col("end.seq").alias("end_seq"),
        F.col("start.logged_at").alias("started_at"), F.col("end.logged_at").alias("ended_at"),
        "lowest")


def size_summaries(changes: DataFrame) -> DataFrame:
    """Per UTC day and method, the number of changes and a sketch of their sizes."""
    method = strip_text("method")
    sizes = changes.where(F.col("logged_at").isNotNull() & method.isin(*SIZED_METHODS)).select(
        utc_day(F.col("logged_at")).alias("day"), method.alias("method"),
        parse_decimal("param").alias("size")).where("size is not null")
    return sizes.groupBy("day", "method").agg(
        F.count(F.lit(1)).alias("changes"),
        F.kll_sketch_agg_double("size", F.lit(800)).alias("sketch"))


def sizes_per_month(summaries: DataFrame) -> DataFrame:
    """Number of changes and their 10th, 50th and 90th percentile per month and method.

    Sketches of days are merged, so any period can be answered without the log.
    """
    merged = summaries.groupBy(F.trunc("day", "month").alias("month"), "method").agg(
        F.sum("changes").alias("changes"),
        F.kll_merge_agg_double("sketch", F.lit(800)).alias("sketch"))
    return merged.select("month", "method", "changes", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(share / 100)).alias(f"p{share}")
        for share in (10, 50, 90)])


# Entry points over the stored tables ---------------------------------------

def inventory_replay_all_methods(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_all_job(load_snapshot(spark, base_dir), load_changes(spark, base_dir),
                          run_folder(spark, "inventory_replay_all_methods"))


def inventory_daily_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_stock(load_snapshot(spark, base_dir), load_changes(spark, base_dir))


def inventory_shortages(spark: SparkSession, base_dir: str) -> DataFrame:
    return shortages(load_snapshot(spark, base_dir), load_changes(spark, base_dir))


def inventory_change_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    table = f"{run_folder(spark, 'inventory_change_sizes')}/daily"
    return sizes_per_month(replace_table(size_summaries(load_changes(spark, base_dir)), table))


# Check SQL (DuckDB dialect) over the raw tables ----------------------------

_TYPED_SQL = r"""
WITH typed AS (
  SELECT seq, logged_at, name, trim(method) AS op, trim(param, E' \t\n\r\f\v') AS param,
         CASE WHEN regexp_full_match(param, '\s*[+-]?\d+\s*')
              THEN TRY_CAST(trim(param, E' \t\n\r\f\v') AS BIGINT) END AS whole,
         CASE WHEN regexp_full_match(param, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              THEN TRY_CAST(trim(param, E' \t\n\r\f\v') AS DOUBLE) END AS number
  FROM inventory_changes)
"""

INVENTORY_REPLAY_ALL_METHODS_SQL = _TYPED_SQL + """,
effects AS (
  SELECT seq, name, op,
         CASE WHEN op IN ('quantity_sub', 'quantity_add') THEN whole END AS quantity,
         CASE WHEN number IS NULL THEN NULL
              WHEN op = 'price_percent' THEN {'a': 1 + number, 'b': 0.0::DOUBLE}
              WHEN op = 'price_abs' THEN {'a': 1.0::DOUBLE, 'b': number} END AS price,
         CASE WHEN op = 'available' THEN coalesce(lower(param) = 'true', false) END AS flag
  FROM typed WHERE name IS NOT NULL),
per_name AS (
  SELECT name, coalesce(bool_or(op = 'remove'), false) AS removed, sum(quantity) AS quantity,
         list(price ORDER BY seq) FILTER (price IS NOT NULL) AS prices,
         arg_max(flag, seq) FILTER (flag IS NOT NULL) AS flag,
         count(quantity) + count(price) + count(flag) AS changes
  FROM effects GROUP BY name)
SELECT i.name,
       CASE WHEN p.prices IS NULL OR i.price IS NULL THEN i.price ELSE list_reduce(
         list_prepend({'a': i.price, 'b': 0.0::DOUBLE}, p.prices),
         lambda x, m: {'a': x.a * m.a + m.b, 'b': 0.0::DOUBLE}).a END AS price,
       CAST(i.quantity + coalesce(p.quantity, 0) AS BIGINT) AS quantity, i.category, i.fromCity,
       coalesce(p.flag, i.isAvailable) AS isAvailable, i.views,
       coalesce(p.changes, 0) AS update_count
FROM inventory i LEFT JOIN per_name p ON i.name = p.name WHERE NOT coalesce(p.removed, false)
"""

# Replays the log afresh for every day.
INVENTORY_DAILY_STOCK_SQL = _TYPED_SQL + """,
dated AS (
  SELECT *, CAST(timezone('UTC', logged_at) AS DATE) AS day FROM typed),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM dated),
states AS (
  SELECT d.day, t.name, bool_or(op = 'remove') AS removed,
         coalesce(sum(whole) FILTER (op = 'quantity_sub'), 0) AS added,
         coalesce(product(1 + number) FILTER (op = 'price_percent'), 1) AS factor
  FROM days d JOIN dated t ON t.day <= d.day OR t.day IS NULL
  WHERE name IS NOT NULL GROUP BY ALL)
SELECT d.day, i.category, count(*) AS "rows",
       CAST(coalesce(sum(i.quantity + coalesce(s.added, 0)), 0) AS BIGINT) AS quantity,
       coalesce(sum(i.price * coalesce(s.factor, 1) * (i.quantity + coalesce(s.added, 0))), 0)
         AS stock_value
FROM days d CROSS JOIN inventory i LEFT JOIN states s ON s.day = d.day AND s.name = i.name
WHERE i.category IS NOT NULL AND NOT coalesce(s.removed, false)
GROUP BY ALL
"""
