"""Snapshots, merges, CSV exchange, sale validation and the streaming jobs."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from parcelkit.operators.relational import likely_in
from parcelkit.plans import feeds, recipe
from parcelkit.session import work_dir
from parcelkit.sources.snapshot import latest_version
from parcelkit.sources.tables import PROPERTY_SCHEMA, SALE_SCHEMA, read_sales, table_path
from parcelkit.streaming import sales as streams
from tests.conftest import assert_frames_match


def fresh(spark, name: str) -> str:
    return work_dir(spark, "tests", name, uuid.uuid4().hex[:10])


def batches_of(df, key: str, n: int):
    b = F.pmod(F.xxhash64(F.col(key)), F.lit(n))
    return [df.where(b == i) for i in range(n)]


def test_cached_acquire_reuses_snapshot(spark, small_dir):
    root = fresh(spark, "snapshot")
    first = recipe.cached_acquire_at(spark, small_dir, root).toPandas()
    assert_frames_match(first, recipe.acquire_properties(spark, small_dir).toPandas())
    # With a complete snapshot the sources are not read: a missing folder still works.
    again = recipe.cached_acquire_at(spark, os.path.join(small_dir, "no-such-folder"), root).toPandas()
    assert_frames_match(again, first)
    assert dict(recipe.cached_acquire_at(spark, small_dir, root).dtypes)["buildingclassdesc"] == "string"


def test_snapshot_ignores_an_interrupted_write(spark, small_dir):
    root = fresh(spark, "interrupted")
    partial = f"{root}/v000000000000001-dead"
    recipe.acquire_properties(spark, small_dir).limit(5).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))  # as if the job had stopped before commit
    assert latest_version(spark, root) is None
    rows = recipe.cached_acquire_at(spark, small_dir, root)
    assert rows.count() == recipe.acquire_properties(spark, small_dir).count()


def test_parcel_upserts_any_order_idempotent(spark, odd_dir):
    raw = spark.read.schema(PROPERTY_SCHEMA).parquet(table_path(odd_dir, "properties_2017"))
    want = feeds.newest_assessment(raw).toPandas()
    parts = batches_of(raw, "id", 4)
    root = fresh(spark, "upsert")
    once = feeds.merge_parcel_batches(spark, root, list(reversed(parts))).toPandas()
    twice = feeds.merge_parcels(spark, root, parts[2]).toPandas()
    assert_frames_match(once, want)
    assert_frames_match(twice, want)
    assert once.parcelid.is_unique


def test_incremental_acquire_equals_full_acquire(spark, odd_dir):
    root = fresh(spark, "incremental")
    parts = batches_of(read_sales(spark, odd_dir), "id", 3)
    for b in parts + parts[:1]:
        out = feeds.merge_sale_batch(spark, odd_dir, root, b)
    assert_frames_match(out.toPandas(), recipe.acquire_properties(spark, odd_dir).toPandas())


def test_parcels_are_thinned_out_before_a_join(spark):
    parcels = spark.range(100_000).withColumn("parcelid", F.col("id") * 7)
    keys = parcels.where("id % 50 = 0").select("parcelid").unionAll(spark.createDataFrame([(None,)], "parcelid long"))
    for slots, most in ((1 << 26, 2100), (1 << 6, 100_000)):
        kept = likely_in(parcels, keys, "parcelid", slots)
        assert kept.columns == parcels.columns
        assert kept.where("id % 50 = 0").count() == 2000 and kept.count() == kept.distinct().count() <= most


def test_csv_round_trip_and_strict_types(spark, small_dir):
    clean = recipe.prepare_properties(spark, small_dir)
    back = feeds.clean_to_csv(clean, fresh(spark, "csv"))
    assert_frames_match(back.toPandas(), clean.toPandas(), rtol=0, atol=0)
    acquired = recipe.acquire_properties(spark, small_dir)
    path = fresh(spark, "csv-acq")
    from parcelkit.sources.text import write_csv

    write_csv(acquired, path)
    assert_frames_match(feeds.read_acquired_csv(spark, path).toPandas(), acquired.toPandas(), rtol=0, atol=0)
    bad = fresh(spark, "csv-bad")
    # Made-up file with a text value in a number column.
    spark.createDataFrame([("1", "x")], "id string, parcelid string").write.option("header", "true").csv(bad)
    with pytest.raises(Exception):
        feeds.read_acquired_csv(spark, bad).collect()


def test_sale_validation(spark):
    # Made-up sale rows: valid, repeated, impossible dates and missing keys.
    rows = [
        (1, 10, 0.1, "2017-03-01"), (1, 10, 0.1, "2017-03-01"), (2, 11, None, "2016-12-31"),
        (3, 12, 0.2, "2017-02-30"), (4, 13, 0.3, "2017/01/05"), (5, None, 0.1, "2017-01-05"),
        (None, 14, 0.1, "2017-01-05"), (6, 15, 0.0, "17-01-05"), (7, 16, 0.0, " 2017-01-05"),
    ]
    df = spark.createDataFrame(rows, SALE_SCHEMA)
    valid, invalid = feeds.validate_sales(df)
    assert sorted(r["id"] for r in valid.collect()) == [1, 2]
    reasons = {r["id"]: r["reason"] for r in invalid.collect()}
    assert set(reasons) == {3, 4, 5, None, 6, 7}
    assert reasons[5] == "missing parcelid"


def land(spark, source_dir: str, landing: str, part: int) -> None:
    sales = spark.read.schema(SALE_SCHEMA).parquet(table_path(source_dir, "predictions_2017"))
    lo, hi = sales.agg(F.min("id"), F.max("id")).collect()[0]
    mid = lo + (hi - lo) // 2
    chunk = sales.where(F.col("id") <= mid) if part == 0 else sales.where(F.col("id") > mid)
    chunk.repartitionByRange(4, "id").write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def stream_runs(spark, odd_dir):
    base = fresh(spark, "streams")
    landing = base + "/landing"
    out = {}
    for part in range(2):
        land(spark, odd_dir, landing, part)  # a restart falls between the two parts
        out["dedup"] = streams.dedup_sales(spark, landing, base + "/dedup", base + "/c1", files_per_batch=2)
        out["latest"] = streams.latest_sales(spark, landing, base + "/latest", base + "/c2", files_per_batch=2)
        out["zip"] = streams.zip_error_stats(spark, odd_dir, landing, base + "/zip", base + "/c3", files_per_batch=2)
    return out


def test_stream_dedup(spark, odd_dir, stream_runs):
    want = read_sales(spark, odd_dir).dropDuplicates().toPandas()
    got = stream_runs["dedup"].toPandas()
    assert got.id.is_unique
    assert_frames_match(got, want)


def test_stream_latest(spark, odd_dir, stream_runs):
    sales = read_sales(spark, odd_dir).where(F.col("transactiondate").startswith("2017"))
    want = (
        sales.groupBy("parcelid")
        .agg(F.max(F.struct("transactiondate", "id", "logerror")).alias("b"))
        .select("parcelid", F.col("b.id").alias("sale_id"), "b.logerror", "b.transactiondate")
    )
    assert_frames_match(stream_runs["latest"].toPandas(), want.toPandas())


def test_stream_zip_stats(spark, odd_dir, stream_runs):
    from parcelkit.sources.tables import read_properties

    zips = streams.parcel_zips(read_properties(spark, odd_dir))
    sales = read_sales(spark, odd_dir).dropDuplicates(["id"]).join(zips, "parcelid")
    want = sales.groupBy("regionidzip", F.substring("transactiondate", 1, 7).alias("month")).agg(
        F.count("*").alias("n_sales"), F.count("logerror").alias("n_logerror"), F.avg("logerror").alias("mean_logerror")
    )
    assert_frames_match(stream_runs["zip"].toPandas(), want.toPandas())


def test_keyed_log_compacts_and_ignores_covered_replays(spark):
    from parcelkit.sources.keyed import KeyedLog

    schema = "k long, v long, tag string"
    log = KeyedLog(spark, fresh(spark, "keyed"), spark.createDataFrame([], schema).schema, ["k"], [F.col("v").desc()],
                   compact_every=3)
    for i in range(7):
        log.append(spark.createDataFrame([(j, i * 10 + j, f"b{i}") for j in range(5)], schema))
    log.append(spark.createDataFrame([(0, 1, "replay of an old batch")], schema), seq=0)
    got = {r["k"]: (r["v"], r["tag"]) for r in log.current().collect()}
    assert got == {j: (60 + j, "b6") for j in range(5)}
    assert log._base()[0] >= 2
