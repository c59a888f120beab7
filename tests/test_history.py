"""Parcel history, sales with their assessment and drift alarms against plain SQL and brute force."""

from __future__ import annotations

import uuid
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelkit.operators.temporal import as_of
from parcelkit.plans import history
from parcelkit.session import work_dir
from parcelkit.sources.tables import PROPERTY_SCHEMA, SALE_SCHEMA, read_sales, table_path
from parcelkit.streaming import alarms
from tests.conftest import assert_frames_match, duck


def fresh(spark, name: str) -> str:
    return work_dir(spark, "tests", name, uuid.uuid4().hex[:10])


def with_years(spark, source_dir: str):
    """The parcel rows with invented assessment years: several for each parcel, some unusable."""
    raw = spark.read.schema(PROPERTY_SCHEMA).parquet(table_path(source_dir, "properties_2017"))
    year = F.when(F.col("id") % 17 == 0, float("nan")).when(F.col("id") % 19 == 0, 2016.5).otherwise(2014.0 + F.col("id") % 4)
    return raw.withColumn("assessmentyear", year).withColumn("parcelid", F.col("parcelid") - F.col("parcelid") % 5)


def expected(source_dir: str, sql: str, rows: pd.DataFrame) -> pd.DataFrame:
    con = duck(source_dir)
    con.execute("DROP VIEW properties_2017")
    con.register("properties_2017", rows)
    return con.execute(sql).df()


def dates_as_text(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(**{c: pd.to_datetime(df[c]).dt.strftime("%Y-%m-%d") for c in ("valid_from", "valid_to")})


def test_history_is_the_same_for_every_order_of_batches(spark, odd_dir):
    raw = with_years(spark, odd_dir)
    want = dates_as_text(expected(odd_dir, history.PARCEL_HISTORY_SQL, raw.toPandas()))
    assert want.valid_to.notna().any() and (want.valid_to == want.valid_from).any()
    for order in ([0, 1, 2, 0], [2, 1, 0]):
        root = fresh(spark, "history")
        for i in order:
            history.merge_assessments(spark, root, raw.where(F.pmod(F.xxhash64("id"), F.lit(3)) == i))
        assert_frames_match(dates_as_text(history.parcel_history(spark, root).toPandas()), want)
    assert history.quarantine_log(spark, root).current().count() == raw.where(~history.usable_year()).count() > 0


def test_a_repeated_merge_writes_nothing(spark):
    rows = spark.createDataFrame([(1, 7, 2016.0), (2, 7, 2018.0), (3, 7, 2017.0)], "id long, parcelid long, assessmentyear double")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in PROPERTY_SCHEMA.names])
    root = fresh(spark, "again")
    for batch in (rows.where("id < 3"), rows.where("id = 3"), rows):
        history.merge_assessments(spark, root, batch)
    spans = {r.id: (str(r.valid_from), str(r.valid_to), r.is_current) for r in history.parcel_history(spark, root).collect()}
    assert spans == {
        1: ("2016-01-01", "2017-01-01", False), 3: ("2017-01-01", "2018-01-01", False), 2: ("2018-01-01", "None", True),
    }
    log = history.history_log(spark, root)
    assert [spark.read.parquet(path).count() for _, path in log._live_deltas()] == [2, 2, 0]
    kept = history.assessment_log(spark, root)
    assert [spark.read.parquet(path).count() for _, path in kept._live_deltas()] == [2, 1, 0]  # each assessment once


def test_sales_get_the_assessment_of_their_day(spark, odd_dir):
    from parcelkit.plans.feeds import validate_sales
    from parcelkit.sources.tables import nan_to_null

    raw = with_years(spark, odd_dir)
    sales = read_sales(spark, odd_dir).withColumn("parcelid", F.col("parcelid") - F.col("parcelid") % 5).withColumn(
        "transactiondate", F.concat((F.lit(2013) + F.col("id") % 5).cast("string"), F.substring("transactiondate", 5, 6))
    )
    con = duck(odd_dir)
    con.execute("DROP VIEW properties_2017")
    con.execute("DROP VIEW predictions_2017")
    con.register("properties_2017", raw.toPandas())
    con.register("predictions_2017", sales.toPandas())
    want = con.execute(history.SALES_WITH_ASSESSMENT_SQL).df()
    got = history.sales_as_of(validate_sales(sales)[0], nan_to_null(raw)).toPandas()
    assert want.id.isna().any() and want.groupby("parcelid").id.nunique().max() > 1
    assert_frames_match(got, want)


def test_as_of_with_a_hot_key(spark):
    events = spark.range(20_000).select(F.lit(1).alias("k"), (F.col("id") % 50).alias("t"), F.col("id").alias("event"))
    versions = spark.createDataFrame([(1, 10, 5), (1, 10, 9), (1, 30, 2), (2, 0, 1)], "k int, t long, v long")
    got = as_of(events, versions, "k", "t", "v").groupBy("v").count().collect()
    assert {r["v"]: r["count"] for r in got} == {None: 4000, 9: 8000, 2: 8000}


def brute_alarms(days: dict) -> list[tuple]:
    out = []
    for zip_code, totals in days.items():
        n, s, up, down = 0, 0.0, 0.0, 0.0
        for day in sorted(totals):
            k, t = len(totals[day]), sum(totals[day])
            if n >= 30:
                up, down = max(0.0, up + t - k * (s / n + 0.05)), max(0.0, down + k * (s / n - 0.05) - t)
            if up > 0.5 or down > 0.5:
                out.append((zip_code, day, "up" if up > 0.5 else "down", n + k, max(up, down)))
                n, s, up, down = 0, 0.0, 0.0, 0.0
            else:
                n, s = n + k, s + t
    return sorted(out)


@pytest.mark.parametrize("files", [1, 4])
def test_alarms_follow_late_sales(spark, mid_dir, tmp_path, files):
    # Invented drift: log errors of later months are shifted, and sales arrive in no order.
    sales = spark.read.schema(SALE_SCHEMA).parquet(table_path(mid_dir, "predictions_2017"))
    shift = F.when(F.col("transactiondate") > "2017-06", 0.2).when(F.col("transactiondate") > "2017-03", -0.2).otherwise(0.0)
    sales = sales.withColumn("logerror", F.col("logerror") + shift)
    landing, root = str(tmp_path / "landing"), fresh(spark, "alarms")
    for part in range(2):
        chunk = sales.where(F.pmod(F.xxhash64("id"), F.lit(2)) == part)
        chunk.repartition(4).write.mode("append").parquet(landing)
        got = alarms.zip_error_alarms(spark, mid_dir, landing, root, str(tmp_path / "progress"), files_per_batch=files)
    rows = duck(mid_dir).execute(
        "SELECT parcelid, CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END AS zip FROM properties_2017 "
        "QUALIFY row_number() OVER (PARTITION BY parcelid ORDER BY id DESC) = 1"
    ).df().dropna().set_index("parcelid").zip
    days = defaultdict(lambda: defaultdict(list))
    for r in sales.toPandas().drop_duplicates("id").dropna(subset=["logerror"]).itertuples():
        if r.parcelid in rows.index:
            days[rows[r.parcelid]][r.transactiondate].append(r.logerror)
    want = brute_alarms(days)
    found = sorted(tuple(r) for r in got.collect())
    assert {w[2] for w in want} == {"up", "down"}
    assert [f[:4] for f in found] == [w[:4] for w in want]
    assert [f[4] for f in found] == pytest.approx([w[4] for w in want])
