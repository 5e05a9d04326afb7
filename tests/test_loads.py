"""Loads of a second delivery: what they replace, what they leave and what they search."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from facetwise.operators import facts
from facetwise.plans import jobs
from facetwise.plans.warehouse import build_warehouse, checkout_lines, fact_rows
from facetwise.schemas import FACT_COLUMNS
from facetwise.sources import sinks
from facetwise.sources.day_index import DayIndex
from facetwise.sources.readers import Sources
from tests import golden
from tests.compare import spark_bag

BOTH = ("raw_events", "raw_events_next")


@pytest.fixture(scope="module")
def recent(spark, odd, tmp_path_factory):
    """The last two months of a delivery with missing and repeated keys, and the next delivery."""
    folder = str(tmp_path_factory.mktemp("recent"))
    since = F.col("time_stamp").isNull() | (F.col("time_stamp") >= 1619827200)
    for name in (*BOTH, "ip_locations", "products", "exchange_rate"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        (table.where(since) if name == "raw_events" else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_lookback_replaces_days_whole(spark, recent, tmp_path):
    root = str(tmp_path / "wh")
    first = build_warehouse(spark, Sources(spark, recent), root)
    before = first.table("fact_sale").collect()
    start = max(r["checkout_date"] for r in before if r["checkout_date"]) - timedelta(days=6)

    loaded = build_warehouse(spark, Sources(spark, recent, BOTH), root, lookback_days=7)
    lines = checkout_lines(loaded)
    new = [tuple(r) for r in fact_rows(loaded, lines).collect() if r["checkout_date"] and r["checkout_date"] >= start]
    keys = {r[0] for r in new} - {None}
    kept = [
        tuple(r) for r in before
        if r["order_item_sk"] not in keys and (r["checkout_date"] is None or r["checkout_date"] < start)
    ]
    assert any(r[0] is None for r in new)
    after = Counter(tuple(r) for r in loaded.table("fact_sale").collect())
    assert after == Counter(kept + new)

    # The same days again, with the high-water mark of then.
    delta = fact_rows(loaded, facts.select_increment(lines, start - timedelta(days=1)))
    sinks.upsert_by_key(
        spark, loaded.path("fact_sale"), delta, loaded.fact_loads, FACT_COLUMNS, index=loaded.fact_days, replace_from=start
    )
    assert Counter(tuple(r) for r in loaded.table("fact_sale").collect()) == after


def test_first_load_that_stops_is_repeated(spark, tmp_path, monkeypatch):
    folder = golden.write_delivery(spark, str(tmp_path / "in"))
    root = str(tmp_path / "wh")
    move = sinks._take_place

    def stop(spark, version, path, staging_root):
        if path.endswith("fact_sale"):
            raise RuntimeError("stopped")
        move(spark, version, path, staging_root)

    monkeypatch.setattr(sinks, "_take_place", stop)
    with pytest.raises(RuntimeError):
        build_warehouse(spark, Sources(spark, folder), root)
    monkeypatch.undo()
    assert build_warehouse(spark, Sources(spark, folder), root).table("fact_sale").count() == 4


def test_index_names_every_day_that_may_hold_an_order(spark, tmp_path):
    index = DayIndex(str(tmp_path / "days"))
    rows = [("a", date(2021, 1, 1)), ("b", date(2021, 1, 2)), ("a", None), (None, date(2021, 1, 3))]
    schema = "order_id string, checkout_date date"
    stored = [date(2021, 1, d) for d in (1, 2, 3)] + [None]
    asked = spark.createDataFrame([("a", None), (None, None)], schema)
    assert index.days_of(asked, stored) == set(stored)  # nothing is known yet
    index.record(spark.createDataFrame(rows, schema))
    # Nothing was recorded for the third day, so it has to be searched.
    assert index.days_of(asked, stored) == {date(2021, 1, 1), date(2021, 1, 3), None}


def test_merge_reads_keys_of_named_days_only(spark, recent, tmp_path, monkeypatch):
    plain, indexed = (str(tmp_path / n) for n in ("plain", "indexed"))
    searched = []
    days_of = DayIndex.days_of

    def everywhere(self, rows, stored):
        return set(stored)

    def noted(self, rows, stored):
        found = days_of(self, rows, stored)
        searched.append((len(found), len(stored)))
        return found

    results = []
    for root, look in ((plain, everywhere), (indexed, noted)):
        monkeypatch.setattr(DayIndex, "days_of", look)
        build_warehouse(spark, Sources(spark, recent), root)
        results.append(spark_bag(build_warehouse(spark, Sources(spark, recent, BOTH), root).table("fact_sale")))
    assert results[0] == results[1]
    assert len(searched) == 1 and searched[0][0] < searched[0][1]


def test_impact_preview_agrees_with_the_load(spark, recent):
    before = jobs.fact_sale(spark, recent)
    rows = before.count()
    impact = {r["checkout_date"]: r for r in jobs.preview_load_impact(spark, recent).collect()}
    assert impact and jobs.fact_sale(spark, recent).count() == rows
    after = jobs.fact_sale_incremental(spark, recent)
    newest = before.agg(F.max("checkout_date")).first()[0]
    new = after.where(F.col("checkout_date") > F.lit(newest))
    assert rows - sum(r["replaced_lines"] for r in impact.values()) + new.count() == after.count()
    left = {r["checkout_date"]: r["count"] for r in after.groupBy("checkout_date").count().collect()}
    assert all(r["remaining_lines"] == left.get(day, 0) for day, r in impact.items())


def test_staging_views_are_published(spark, small):
    for name in ("stg_ip", "stg_checkout", "stg_products"):
        spark.catalog.dropTempView(name)
        rows = getattr(jobs, name)(spark, small).count()
        assert spark.table(name).count() == rows > 0
