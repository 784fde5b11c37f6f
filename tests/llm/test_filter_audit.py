"""The filter audit against its SQL and against single documents counted by hand."""

from math import factorial

import duckdb
import pytest

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_root
from tidewater.llm.filter_audit import FILTER_STEPS_SQL, audit, exchanges
from tidewater.sources.tables import read_table

DOCS = "doc_id long, text string, lang string, part string, print string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_sql(spark, folder):
    base = f"{data_root()}/{folder}"
    found = audit(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    columns, expected = duck_rows(FILTER_STEPS_SQL, base, ["documents", "labels"])
    assert found.columns == columns
    assert_same_rows([tuple(r) for r in found.collect()], expected)


def test_odd_rows_match_sql(spark):
    long = " ".join(f"w{n}" for n in range(120))
    rows = [(1, None, None), (2, "", "x"), (3, long, "x"), (4, long, None), (5, long, "x"),
            (6, long + " #", ""), (7, "AB " * 200, "x"), (8, long * 400, "x")]
    docs = spark.createDataFrame([(*r, "p", "q") for r in rows], DOCS)
    labels = spark.createDataFrame([(3, 1, 0), (5, 1, 1), (7, 0, 1), (99, 1, 1)], LABELS)
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas())
    assert_same_rows([tuple(r) for r in audit(docs, labels).collect()],
                     con.sql(FILTER_STEPS_SQL).fetchall())


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "same", "x", "", "")] * 3 + [(None, "same", "x", "", "")],
                                 DOCS)
    labels = spark.createDataFrame([], LABELS)
    assert audit(docs.limit(0), labels).count() == 0
    first = audit(docs, labels).where("filter_order = 'EABCD'").orderBy("step").first()
    assert (first.removed, first.kept) == (3, 1)


@pytest.mark.parametrize("n", range(1, 7))
def test_exchanges_visit_every_order_once(n):
    order = list(range(n))
    seen = [tuple(order)]
    for place in exchanges(n):
        order[place], order[place + 1] = order[place + 1], order[place]
        seen.append(tuple(order))
    assert len(seen) == len(set(seen)) == factorial(n)
