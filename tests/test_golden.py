"""The hand-worked delivery through the full build and through incremental loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from facetwise.plans.warehouse import build_warehouse
from facetwise.sources import sinks
from facetwise.sources.readers import Sources
from tests import golden


@pytest.fixture()
def delivery(spark, tmp_path):
    return golden.write_delivery(spark, str(tmp_path / "in"))


def _build(spark, folder, root, *events, lookback=None):
    return build_warehouse(spark, Sources(spark, folder, events or ("raw_events",)), root, lookback_days=lookback)


def test_full_build(spark, delivery, tmp_path):
    wh = _build(spark, delivery, str(tmp_path / "wh"))
    assert spark.table("stg_ip").count() == 2
    assert spark.table("stg_checkout").count() == 4
    assert spark.table("stg_products").count() == 3
    assert wh.table("dim_location").count() == 2

    cust = {r["customer_key"]: r for r in wh.table("dim_customers").collect()}
    assert cust["u1"]["device_id"] == "d2"
    assert cust["u1"]["total_orders"] == 2
    assert cust["u1"]["lifetime_value"] == pytest.approx(2501.0)
    assert cust["d3"]["total_orders"] == 1
    assert cust["d3"]["lifetime_value"] == pytest.approx(120.0)

    prods = {r["product_id"]: r for r in wh.table("dim_products").collect()}
    assert prods[1]["current_price"] == 5000 and prods[1]["price_tier"] == "Mid-Range"
    assert prods[1]["brand_line"] == "Ring"
    assert prods[1]["price_range"] == 1500 and prods[1]["price_range_pct"] == 50.0
    assert prods[2]["price_tier"] == "Luxury" and prods[2]["category_name"] == "Uncategorized"
    assert prods[2]["size_cm"] == "5" and prods[2]["price_range"] == 10
    assert prods[2]["price_range_pct"] is None

    stores = {r["store_id"]: r for r in wh.table("dim_store").collect()}
    assert set(stores) == {"6", "7"}
    assert (stores["6"]["store_code"], stores["6"]["country_code"], stores["6"]["currency_code"], stores["6"]["language"]) == ("glde", "DE", "EUR", "German")
    assert (stores["7"]["store_code"], stores["7"]["country_code"], stores["7"]["currency_code"], stores["7"]["language"]) == ("glca", "CA", "CAD", "English")

    fact = wh.table("fact_sale")
    rows = sorted(fact.collect(), key=lambda r: (r["order_id"], r["option_id"] or ""))
    got = [
        (r["order_id"], r["option_id"], str(r["checkout_date"]), r["checkout_hour"], r["currency_code"],
         r["exchange_rate"], round(r["revenue_usd"], 2), r["has_customization"], r["data_quality_status"])
        for r in rows
    ]
    assert got == [
        ("100", "10", "2020-04-04", 11, "EUR", 1.18, 1416.59, True, "Valid"),
        ("100", "11", "2020-04-04", 11, "EUR", 1.18, 1416.59, True, "Valid"),
        ("101", None, "2020-04-05", 15, "CAD", 1.0, 100.0, False, "Valid"),
        ("102", "10", "2020-04-05", 15, "JPY", 1.0, 120.0, True, "Missing Product"),
    ]
    assert fact.agg(F.sum("revenue_usd")).first()[0] == pytest.approx(3053.18)
    assert fact.columns[11] == "checkout_date"


def _days(wh):
    return sorted(str(r[0]) for r in wh.table("fact_sale").select("checkout_date").distinct().collect())


def _rows(wh):
    cols = [c for c in wh.table("fact_sale").columns if c not in ("created_at", "updated_at")]
    return sorted(tuple(r) for r in wh.table("fact_sale").select(*cols).collect())


APRIL_6 = 1586160000 + 3600


def test_rerun_without_new_events_changes_nothing(spark, delivery, tmp_path):
    root = str(tmp_path / "wh")
    wh = _build(spark, delivery, root)
    before = _rows(wh)
    _build(spark, delivery, root, "raw_events", "raw_events_next")
    assert _rows(wh) == before


def test_late_order_skipped_then_loaded_with_lookback(spark, tmp_path):
    late = golden.event("checkout_success", 200, 1586100000 + 7200, "u9", "d9", 6, "192.0.2.1",
                        [(1, "10.00", "€", [golden.opt("10", "1")])])
    folder = golden.write_delivery(spark, str(tmp_path / "in"), next_events=[late])
    root = str(tmp_path / "wh")
    wh = _build(spark, folder, root)
    _build(spark, folder, root, "raw_events", "raw_events_next")
    assert wh.table("fact_sale").count() == 4
    _build(spark, folder, root, "raw_events", "raw_events_next", lookback=1)
    assert wh.table("fact_sale").where(F.col("order_id") == "200").count() == 1


def test_new_order_inserted(spark, tmp_path):
    new = golden.event("checkout_success", 300, APRIL_6, "u9", "d9", 6, "192.0.2.1",
                       [(1, "10.00", "€", [golden.opt("10", "1")])])
    folder = golden.write_delivery(spark, str(tmp_path / "in"), next_events=[new])
    root = str(tmp_path / "wh")
    wh = _build(spark, folder, root)
    _build(spark, folder, root, "raw_events", "raw_events_next")
    assert wh.table("fact_sale").count() == 5
    assert "2020-04-06" in _days(wh)


def test_resent_order_moves_and_empty_day_disappears(spark, tmp_path):
    resent = list(golden.EVENTS[0])
    resent[1] = APRIL_6
    folder = golden.write_delivery(spark, str(tmp_path / "in"), next_events=[tuple(resent)])
    root = str(tmp_path / "wh")
    wh = _build(spark, folder, root)
    _build(spark, folder, root, "raw_events", "raw_events_next")
    assert wh.table("fact_sale").count() == 4
    assert _days(wh) == ["2020-04-05", "2020-04-06"]
    moved = wh.table("fact_sale").where(F.col("order_id") == "100").select("checkout_date").distinct().collect()
    assert [str(r[0]) for r in moved] == ["2020-04-06"]
    # A rerun is a no-op.
    before = _rows(wh)
    _build(spark, folder, root, "raw_events", "raw_events_next")
    assert _rows(wh) == before


def test_interrupted_merge_is_finished_by_rerun(spark, tmp_path):
    from facetwise.plans.warehouse import build_dimensions, build_staging, materialize, stage_increment
    from facetwise.schemas import FACT_COLUMNS

    resent = list(golden.EVENTS[0])
    resent[1] = APRIL_6
    new = golden.event("checkout_success", 300, APRIL_6 + 60, "u9", "d9", 7, "192.0.2.2",
                       [(2, "10.00", "$", [golden.opt("10", "1")])])
    folder = golden.write_delivery(spark, str(tmp_path / "in"), next_events=[tuple(resent), new])
    straight_root = str(tmp_path / "straight")
    straight = _build(spark, folder, straight_root)
    _build(spark, folder, straight_root, "raw_events", "raw_events_next")
    expected = _rows(straight)

    root = str(tmp_path / "wh")
    wh = _build(spark, folder, root)
    both = Sources(spark, folder, ("raw_events", "raw_events_next"))
    stg = build_staging(spark, both)
    lines = materialize(stg.stg_checkout, f"{wh.work}/stg_checkout")
    build_dimensions(wh, lines, stg.stg_products)
    manifest = stage_increment(wh, lines)
    assert manifest.days == ["2020-04-04", "2020-04-06"]
    sinks.publish_merge(spark, wh.path("fact_sale"), manifest, wh.fact_loads, FACT_COLUMNS, only_days=["2020-04-06"])
    _build(spark, folder, root, "raw_events", "raw_events_next")
    assert _rows(wh) == expected
    assert sinks.read_manifest(spark, wh.fact_loads).status == "done"


def test_surrogate_keys_are_stable_and_null_safe(spark):
    from facetwise.functions import keys

    df = spark.createDataFrame([("a",), (None,), ("a",)], "t string")
    vals = [r[0] for r in df.select(keys.surrogate_key(F.col("t"))).collect()]
    assert vals[0] == vals[2] and vals[1] is None
    assert isinstance(vals[0], int) and 0 <= vals[0] < 2**60


def test_calendar(spark):
    from facetwise.operators.dimensions import dim_date

    d = dim_date(spark)
    assert d.count() == 4018
    weeks = {str(r["date"]): r["week"] for r in d.where(F.col("date").isin(
        dt.date(2020, 1, 1), dt.date(2020, 1, 5), dt.date(2023, 1, 1), dt.date(2023, 12, 31))).collect()}
    assert weeks == {"2020-01-01": 0, "2020-01-05": 1, "2023-01-01": 1, "2023-12-31": 53}
