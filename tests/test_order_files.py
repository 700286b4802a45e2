"""Parsing landed order lines: layouts, quoting, cleaning and edge cases."""

from __future__ import annotations

from quarry.plans import orders as plan
from quarry.sources.order_files import FIXED_WIDTH_LAYOUT, RAW_FIELDS, parse_order_lines


def _fixed(values: dict) -> str:
    line = [" "] * 409
    for name, (start, width) in FIXED_WIDTH_LAYOUT.items():
        v = values.get(name, "")[:width].ljust(width)
        line[start - 1:start - 1 + width] = list(v)
    return "".join(line)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_three_layouts_and_cleaning(spark):
    # Made-up order lines for the test.
    values = {n: f"v{i}" for i, n in enumerate(RAW_FIELDS)}
    header_tab = "\t".join(RAW_FIELDS)
    tab = "\t".join([" v0 ", "null", "NULL", "", "v4"] + [f"v{i}" for i in range(5, 19)])
    comma = ",".join(['"a,b"', '"say ""hi"""', "", " null ", " \tx "] + [f"v{i}" for i in range(5, 19)])
    rows = [("2017-b000.txt", 1, _fixed(values)),
            ("2017-b000.txt", 2, _fixed(values)[:260]),
            ("2018-b000.csv", 1, header_tab),
            ("2018-b000.csv", 2, tab),
            ("2019-b000.csv", 1, "submittedAt,orderId"),
            ("2019-b000.csv", 2, comma),
            ("2019-b000.csv", 3, ",,")]
    raw = parse_order_lines(_lines(spark, rows), at="2024-01-01 00:00:00")
    assert raw.count() == 5
    full = [r for r in raw.collect() if r.ingest_file_name.endswith(".txt")]
    assert sorted(r.product_sold_price or "" for r in full) == ["", "v18"]
    short = [r for r in full if r.product_sold_price is None][0]
    assert short.shipping_address_attention == "v11" and short.shipping_address_address is None
    t = [r for r in raw.collect() if r.ingest_file_name.startswith("2018")][0]
    assert (t.submitted_at, t.order_id, t.customer_id, t.sales_rep_id, t.sales_rep_ssn) == \
        ("v0", None, "NULL", None, "v4")
    c = [r for r in raw.collect() if r.ingest_file_name.startswith("2019") and r.submitted_at][0]
    assert (c.submitted_at, c.order_id, c.customer_id, c.sales_rep_id, c.sales_rep_ssn) == \
        ("a,b", 'say "hi"', None, None, "\tx")
    empty = [r for r in raw.collect() if r.ingest_file_name.startswith("2019") and not r.submitted_at][0]
    assert all(getattr(empty, n) is None for n in RAW_FIELDS)


def test_rep_flag_is_any_dashed_ssn(spark):
    # Made-up rep rows: the same rep in both SSN spellings, and one cast failure.
    base = {n: None for n in RAW_FIELDS}
    rows = []
    for ssn, f in (("123-45-6789", "a.txt"), ("123456789", "b.csv"), ("12x", "c.csv")):
        r = dict(base, sales_rep_id="r1", sales_rep_ssn=ssn, sales_rep_zip="01234",
                 ingest_file_name=f, ingested_at=None)
        rows.append(r)
    raw = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in RAW_FIELDS)
                                + ", ingest_file_name string, ingested_at timestamp")
    reps = {r.sales_rep_ssn: r for r in plan.build_sales_reps(raw).collect()}
    assert reps[123456789]._error_ssn_format is True
    assert reps[123456789].ingest_file_name == "a.txt"
    assert reps[123456789].sales_rep_zip == 1234
    assert reps[None]._error_ssn_format is False


def test_tied_profit_goes_to_smallest_rep(spark):
    rows = [("o1", "p1", "r2", "B", "b", 2, "10.00", "green", "5.00"),
            ("o2", "p1", "r1", "A", "a", 1, "15.00", "green", "5.00"),
            ("o3", "p1", "r3", "C", "c", None, "15.00", "green", "5.00")]
    star = spark.createDataFrame(rows, "order_id string, product_id string, sales_rep_id string, "
                                 "sales_rep_first_name string, sales_rep_last_name string, "
                                 "product_quantity int, product_sold_price string, color string, price string")
    star = star.selectExpr("*", "cast(product_sold_price as decimal(10,2)) as sp", "cast(price as decimal(10,2)) as pr") \
               .drop("product_sold_price", "price").withColumnRenamed("sp", "product_sold_price") \
               .withColumnRenamed("pr", "price")
    top = plan.top_sales_reps(star).collect()
    assert [(r.sales_rep_id, float(r.total_profit)) for r in top] == [("r1", 10.0)]


def test_build_jobs_write_managed_tables(spark):
    from quarry.jobs import orders
    from tests.conftest import data_dir
    rows = {orders.build_sales_reps(spark, data_dir("odd")).count() for _ in range(2)}
    orders.build_orders(spark, data_dir("odd"))
    database = [d.name for d in spark.catalog.listDatabases("order_tables_*")][0]
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(database)}
    assert len(rows) == 1 and kinds["sales_reps"] == kinds["orders"] == "MANAGED"
