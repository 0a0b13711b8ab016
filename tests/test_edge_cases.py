"""One change to the golden dataset per case: bad dates, zones, prices, duplicates, empties."""

from __future__ import annotations

import pytest
from conftest import bag
from golden import DIM_DATE_ROWS, FACT_ROWS, D, golden, golden_rows
from pyspark.sql import functions as F

from salesmart.operators import dimensions as dims
from salesmart.operators import facts, quality


def _with_invoice_dates(values):
    rows = golden_rows()["invoice"]
    return [(i, v, d, a) for (i, _, d, a), v in zip(rows, values)]


def test_null_create_date_fails_dim_date(spark):
    invoices = golden_rows()["invoice"]
    invoices[5] = (6, None, D(0), D(0))
    src = golden(spark, invoice=invoices)
    with pytest.raises(Exception, match="createDate"):
        dims.dim_date(src["invoice"]).collect()
    with pytest.raises(Exception, match="createDate"):
        dims.count_invoice_timestamps(src["invoice"]).collect()
    assert [r["invoice_id"] for r in quality.check_invoice_dates(src["invoice"]).collect()] == [6]
    # Invoice 6 has no sales, so the fact itself is unaffected.
    assert facts.fact_sales_revenue(src).count() == 6


def test_null_create_date_on_matched_invoice_fails_fact(spark):
    invoices = golden_rows()["invoice"]
    invoices[0] = (1, None, D(10000), D(290000))
    with pytest.raises(Exception, match="createDate"):
        facts.fact_sales_revenue(golden(spark, invoice=invoices)).collect()


def test_iso_strings_give_same_outputs(spark):
    text = [r[1].isoformat(sep=" ") for r in golden_rows()["invoice"]]
    src = golden(spark, invoice=_with_invoice_dates(text),
                 schemas={"invoice": "id int, createDate string, totalDiscount decimal(10,2), "
                                     "totalAmount decimal(10,2)"})
    assert bag(dims.dim_date(src["invoice"]).collect()) == bag(DIM_DATE_ROWS)
    assert bag(facts.fact_sales_revenue(src).collect()) == bag(FACT_ROWS)


def test_junk_string_fails(spark):
    text = [r[1].isoformat(sep=" ") for r in golden_rows()["invoice"]]
    text[5] = "junk"
    src = golden(spark, invoice=_with_invoice_dates(text),
                 schemas={"invoice": "id int, createDate string, totalDiscount decimal(10,2), "
                                     "totalAmount decimal(10,2)"})
    with pytest.raises(Exception, match="createDate"):
        dims.dim_date(src["invoice"]).collect()
    assert [r["invoice_id"] for r in quality.check_invoice_dates(src["invoice"]).collect()] == [6]


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_custom_timestamp_format(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    text = [r[1].strftime("%d/%m/%Y %H:%M:%S") for r in golden_rows()["invoice"]]
    src = golden(spark, invoice=_with_invoice_dates(text),
                 schemas={"invoice": "id int, createDate string, totalDiscount decimal(10,2), "
                                     "totalAmount decimal(10,2)"})
    try:
        keys = {r["DateSK"] for r in dims.dim_date(src["invoice"], fmt="dd/MM/yyyy HH:mm:ss").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert keys == {"20240229000000", "20240310023059", "20240904180500", "20241230235959"}


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Ho_Chi_Minh", "UTC"])
def test_session_time_zone_does_not_matter(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        src = golden(spark)
        assert bag(dims.dim_date(src["invoice"]).collect()) == bag(DIM_DATE_ROWS)
        assert bag(facts.fact_sales_revenue(src).collect()) == bag(FACT_ROWS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_price_from_product(spark):
    fact = facts.fact_sales_revenue(golden(spark), price_from="product")
    assert fact.count() == 6
    assert fact.agg(F.sum("LineRevenue_Gross")).first()[0] == D(190000)
    without_price = [r[:7] + r[9:] for r in FACT_ROWS]
    assert bag(r[:7] + r[9:] for r in fact.collect()) == bag(without_price)


def test_price_from_rejects_unknown_table(spark):
    with pytest.raises(ValueError):
        facts.fact_sales_revenue(golden(spark), price_from="invoice")


def test_repeated_movie_multiplies(spark):
    movies = golden_rows()["movie"] + [(100, "Phố Đêm", "Hài")]
    src = golden(spark, movie=movies)
    assert dims.dim_movie(src["movie"]).count() == 3
    assert facts.fact_sales_revenue(src).count() == 10
    assert [r["rows"] for r in quality.join_chain_counts(src).orderBy("step").collect()][1] == 14


def test_no_usage_rows(spark):
    fact = facts.fact_sales_revenue(golden(spark, productusage=[]))
    assert fact.columns == facts.FACT_COLUMNS
    assert fact.count() == 0


def test_no_products(spark):
    src = golden(spark, product=[])
    assert bag(dims.dim_product(src["product"]).collect()) == bag([(-1, "Vé xem phim")])
    assert facts.fact_sales_revenue(src).count() == 0


def test_source_product_minus_one(spark):
    products = golden_rows()["product"] + [(-1, "Combo", D(1))]
    rows = dims.dim_product(golden(spark, product=products)["product"]).collect()
    assert sum(1 for r in rows if r["ProductID_OLTP"] == -1) == 2


def test_ticket_member_name_is_nfc(spark):
    import unicodedata
    name = dims.dim_product(golden(spark)["product"]).where("ProductID_OLTP = -1").first()["Name"]
    assert name == unicodedata.normalize("NFC", name) == "Vé xem phim"


def test_type_violations_found(spark):
    movies = [(100, "x" * 256, "Hài"), (101, "Night Train", "g" * 101)]
    tickets = golden_rows()["ticket"]
    tickets[0] = (2147483648, 1000, 1, D(90000))
    src = golden(spark, movie=movies, ticket=tickets,
                 schemas={"ticket": "id bigint, showtime_id int, invoice_id int, price decimal(10,2)"})
    got = bag(quality.warehouse_type_violations(src).collect())
    assert got == bag([("dim_movie", "Title", 100, "too_long"),
                       ("dim_movie", "Genre", 101, "too_long"),
                       ("fact_sales_revenue", "ItemID_OLTP", 2147483648, "out_of_range")])


def test_supplementary_characters_count_twice(spark):
    # 128 emoji are 256 UTF-16 code units though only 128 characters.
    movies = [(100, "\U0001F600" * 128, None), (101, "\U0001F600" * 127, None)]
    got = quality.warehouse_type_violations(golden(spark, movie=movies)).collect()
    assert [(r["oltp_id"], r["problem"]) for r in got] == [(100, "too_long")]


def test_partition_count_does_not_matter(spark):
    src = golden(spark)
    spread = {k: v.repartition(7) for k, v in src.items()}
    assert bag(facts.fact_sales_revenue(spread).collect()) == bag(FACT_ROWS)
    one = {k: v.coalesce(1) for k, v in src.items()}
    assert bag(facts.fact_sales_revenue(one).collect()) == bag(FACT_ROWS)


def test_price_from_showtime(spark):
    # Made-up showing prices: 70,000 for showing 1000 and 75,000 for showing 1001.
    shows = [(i, m, r, D(70000 if i == 1000 else 75000)) for i, m, r in golden_rows()["showtime"]]
    src = golden(spark, showtime=shows,
                 schemas={"showtime": "id int, movie_id int, room_id int, price decimal(10,2)"})
    fact = facts.fact_sales_revenue(src, price_from="showtime")
    assert fact.count() == 6
    assert fact.agg(F.sum("ItemPrice")).first()[0] == D(4 * 70000 + 2 * 75000)


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_shuffle_partition_count_does_not_matter(spark, partitions):
    from salesmart.operators import reports
    before = spark.conf.get("spark.sql.shuffle.partitions")
    src = golden(spark)
    expected_movies = bag(reports.revenue_by_movie(src).collect())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert bag(facts.fact_sales_revenue(src).collect()) == bag(FACT_ROWS)
        assert bag(reports.revenue_by_movie(src).collect()) == expected_movies
        assert bag(dims.dim_date(src["invoice"]).collect()) == bag(DIM_DATE_ROWS)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
