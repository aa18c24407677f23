"""Estimates checked against exact answers computed by DuckDB, and the activity grids
checked against a plain grouping."""

from __future__ import annotations

import math

from tessera.plans import grid_jobs, tick_jobs
from tests.sql_check import duck


def test_distinct_stocks_per_day_within_five_percent(spark, odd_dir):
    exact = dict(duck(odd_dir).sql(
        "SELECT CAST(timestamp AS DATE), count(DISTINCT stock) FROM ticks GROUP BY 1").fetchall())
    got = {r.day: r.stocks for r in tick_jobs.approx_distinct_stocks_per_day(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_a_day_of_ticks_without_stocks_counts_none(spark, tmp_path):
    rows = [(1, "a", 0), (2, "a", 9), (3, None, 86_400), (4, None, 86_401)]
    spark.createDataFrame(rows, "tick_id long, stock string, s long").selectExpr("tick_id", "stock", "timestamp_seconds(s) AS timestamp").write.parquet(f"{tmp_path}/ticks.parquet")
    assert sorted(r.stocks for r in tick_jobs.approx_distinct_stocks_per_day(spark, str(tmp_path)).collect()) == [0, 1]


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    target = math.ceil(q * len(values))
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - target) <= slack for r in ranks)


def test_price_quantiles_rank_error(spark, odd_dir):
    rows = duck(odd_dir).sql(
        "SELECT stock, list(price) FROM (SELECT DISTINCT tick_id, stock, price FROM ticks "
        "WHERE stock IS NOT NULL AND price IS NOT NULL) GROUP BY stock").fetchall()
    prices = dict(rows)
    got = tick_jobs.approx_price_quantiles(spark, odd_dir).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = prices[r.stock]
        slack = max(1, 0.01 * len(vals))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q, slack)


def test_cell_value_quantiles_rank_error(spark, odd_dir):
    vals = [r[0] for r in duck(odd_dir).sql(
        f"SELECT value FROM ({grid_jobs.GRID_CELLS_SQL.replace('FROM grids', 'FROM (' + grid_jobs.LATEST_GRID_VERSIONS_SQL + ')')}) "
        "WHERE value > 0 AND NOT isnan(value)").fetchall()]
    got = {r.q: r.value for r in grid_jobs.approx_cell_value_quantiles(spark, odd_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        assert _rank_ok(vals, v, q, 0.01 * len(vals))


def test_heavy_hitters_report_every_hot_stock(spark, odd_dir):
    con = duck(odd_dir)
    total = con.sql("SELECT count(*) FROM ticks").fetchall()[0][0]
    counts = dict(con.sql("SELECT stock, count(*) FROM ticks WHERE stock IS NOT NULL GROUP BY 1").fetchall())
    got = {r.stock: r.rows for r in tick_jobs.heavy_hitter_stocks(spark, odd_dir).collect()}
    for s, c in counts.items():
        if c >= 0.01 * total:
            assert s in got and abs(got[s] - c) <= 0.001 * total
        if c < 0.005 * total:
            assert s not in got


def test_activity_grids_share_axes(spark, odd_dir):
    grids = tick_jobs.tick_activity_grids(spark, odd_dir).collect()
    stocks = duck(odd_dir).sql("SELECT count(DISTINCT stock) FROM ticks WHERE stock IS NOT NULL").fetchall()[0][0]
    assert len(grids) == stocks
    first = grids[0]
    assert first.xAxis == [f"{h:02d}" for h in range(24)]
    assert first.yAxis == sorted(first.yAxis) and len(first.yAxis) == 30
    assert all(g.yAxis == first.yAxis and len(g.value) == 30 and all(len(r) == 24 for r in g.value) for g in grids)
