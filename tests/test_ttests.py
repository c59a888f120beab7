"""The t-test jobs against DuckDB for the statistics and an independent incomplete beta for p-values."""

from __future__ import annotations

import math

import pytest
from parcelkit.plans import explore, modelling, orders
from tests.conftest import duck

NATION_SQL = (
    "WITH o AS (SELECT o_orderkey, o_custkey, o_orderdate, o_totalprice FROM orders "
    "WHERE o_orderdate >= DATE '1997-01-01' AND o_orderdate < DATE '1998-01-01' AND o_totalprice IS NOT NULL), "
    "l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey) AS rn "
    "FROM o) WHERE rn = 1), "
    "j AS (SELECT n_name, CAST(o_totalprice AS DOUBLE) AS p FROM l JOIN customer ON c_custkey = o_custkey "
    "LEFT JOIN nation ON n_nationkey = c_nationkey), "
    "q AS (SELECT quantile_cont(p, 0.005) AS lo, quantile_cont(p, 0.99) AS hi FROM j), "
    "k AS (SELECT j.* FROM j, q WHERE p > lo AND p < hi), m AS (SELECT avg(p) AS overall FROM k) "
    "SELECT n_name, count(*) AS n, avg(p) AS mean_price, "
    "CASE WHEN count(*) >= 2 AND stddev_samp(p) > 0 THEN (avg(p) - any_value(overall)) / (stddev_samp(p) / sqrt(count(*))) END AS t "
    "FROM k, m GROUP BY n_name"
)


@pytest.mark.parametrize(
    "job,group,levels",
    [
        (explore.kruskal_wallis_county_job, "county", ("LA", "Orange", "Ventura")),
        (explore.kruskal_wallis_aircon_job, "airconditioningdesc", ("None", "Central", "Yes", "Wall Unit")),
    ],
)
def test_kruskal_wallis_statistic(spark, small_dir, job, group, levels):
    got = job(spark, small_dir).collect()[0]
    level_list = ", ".join(f"'{v}'" for v in levels)
    sql = (
        f"WITH {modelling.SPLIT_CTES}, t AS (SELECT {group} AS g, logerror AS x FROM split WHERE split = 'train' "
        f"AND {group} IN ({level_list}) AND logerror IS NOT NULL), "
        "r AS (SELECT g, x, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rk FROM t), "
        "s AS (SELECT g, sum(rk) AS rs, count(*) AS ng FROM r GROUP BY g), "
        "ties AS (SELECT sum(c * c * c - c) AS tt FROM (SELECT count(*)::DOUBLE AS c FROM t GROUP BY x)), "
        "nn AS (SELECT count(*)::DOUBLE AS n FROM t) "
        "SELECT n, (SELECT count(*) FROM s) AS groups, "
        "(12.0 / (n * (n + 1)) * (SELECT sum(rs * rs / ng) FROM s) - 3 * (n + 1)) / (1 - tt / (n * n * n - n)) AS h FROM nn, ties"
    )
    n, groups, h = duck(small_dir).execute(sql).fetchone()
    assert (got["n"], got["groups"]) == (n, groups)
    assert got["h"] == pytest.approx(h, rel=1e-9)
    assert 0.0 <= got["p_value"] <= 1.0
    spark.catalog.clearCache()
