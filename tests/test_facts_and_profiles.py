"""Facts, ranks, profiles and regional figures on the golden set and on edge cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from regiostat.operators import clustering, dimensions, facts, indicators, reports, cleaning
from regiostat.operators.ranking import dense_rank_desc, line_numbers_by_rank
from regiostat.plans.model import FileModel
from tests import fixtures as fx


@pytest.fixture(scope="module")
def golden(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    latest = facts.latest_facts(fx.golden_measures(spark), runs)
    ranked = indicators.ranked_facts(latest).cache()
    places = dimensions.current_places(cleaning.clean_places(fx.golden_places(spark), runs), runs)
    regions = dimensions.current_regions(cleaning.clean_regions(fx.golden_regions(spark), runs), runs)
    ind = indicators.indicators_left(ranked, places, regions).cache()
    clustered = clustering.assign_profiles(ranked, ["population_year", "gdp_year"]).cache()
    return {"runs": runs, "latest": latest, "ranked": ranked, "ind": ind, "clustered": clustered}


def test_golden_ranks_and_profiles(golden):
    got = {r.state_id: (r.gdp_per_capita_rank, r.cluster + 1, r.cluster_profile)
           for r in golden["clustered"].collect()}
    for sid, (rank, profile) in fx.GOLDEN_EXPECTED.items():
        assert got[sid] == (rank, profile, f"perfil_{profile}_por_pib_per_capita")


def test_golden_z_scores(golden):
    z = clustering.standardize_features(golden["latest"]).where("state_id = 11").first()
    assert z.z_population == pytest.approx(-0.798531, abs=1e-6)
    assert z.z_gdp == pytest.approx(-0.762068, abs=1e-6)
    assert z.z_per_capita == pytest.approx(-1.001256, abs=1e-6)


def test_golden_regional_results(golden):
    summary = {r.region_name: r for r in reports.regional_summary(golden["ind"]).collect()}
    assert set(summary) == {"Alfa", "Beta", "Gama"}
    gama = summary["Gama"]
    assert (gama.population, gama.gdp_thousands, gama.state_count) == (85000000, 4484000000.0, 3)
    assert gama.avg_gdp_per_capita == pytest.approx(67333.333333, abs=1e-5)
    frames = reports.report_frames(golden["ind"])
    millions = {r.region_name: r.population_millions for r in frames["region_population"].collect()}
    assert millions == {"Gama": 85.0, "Beta": 21.0, "Alfa": 2.2}
    share = {r.region_name: r.percent for r in frames["region_population_share"].collect()}
    assert share == {"Gama": 78.5, "Beta": 19.4, "Alfa": 2.1}
    billions = {r.region_name: r.mean_gdp_billions for r in frames["region_mean_gdp"].collect()}
    assert billions == {"Gama": 1494.7, "Beta": 215.5, "Alfa": 11.2}


def test_unknown_region_keeps_null_labels(golden):
    xb = golden["ind"].where("state_id = 42").first()
    assert xb.region_id is None and xb.region_name is None and xb.state_code == "XB"


def test_single_place_vintage_is_degenerate(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    latest = facts.latest_facts(fx.golden_measures(spark, rows=fx.GOLDEN[:1]), runs)
    out = clustering.cluster_places(indicators.ranked_facts(latest)).collect()
    assert [(r.gdp_per_capita_rank, r.cluster, r.cluster_profile) for r in out] == [(1, 0, "perfil_unico")]


def test_three_places_give_three_profiles(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    rows = [fx.GOLDEN[0], fx.GOLDEN[2], fx.GOLDEN[4]]
    latest = facts.latest_facts(fx.golden_measures(spark, rows=rows), runs)
    out = clustering.cluster_places(indicators.ranked_facts(latest))
    assert sorted(r.cluster for r in out.collect()) == [0, 1, 2]


def test_equal_places_still_fill_every_profile(spark):
    rows = [(1, i, 1000, 50.0, 50.0) for i in range(3)]
    rows += [(2, i, 1000 * (1 + i % 2), 50.0, 50.0 / (1 + i % 2)) for i in range(9)]
    df = spark.createDataFrame(rows, "g int, state_id long, population long, gdp_thousands double, "
                                     "gdp_per_capita double")
    got = clustering.assign_profiles(df, ["g"]).collect()
    assert len(got) == 12
    assert {r.cluster for r in got if r.g == 1} == {0, 1, 2}
    assert {r.cluster for r in got if r.g == 2} == {0, 1, 2, 3}
    poor, rich = ({r.cluster for r in got if r.g == 2 and r.population == p} for p in (2000, 1000))
    assert max(poor) < min(rich)


def test_profiles_are_settled_and_near_the_best_cost(spark, small_dir):
    """Every place is nearest to its own profile's mean, and no single-machine start is 5 % cheaper."""
    ranked = FileModel(spark, small_dir).ranked
    z = clustering.standardize_features(ranked)
    rows = (clustering.cluster_places(ranked).where("cluster >= 0")
            .join(z, ["state_id", "population_year", "gdp_year"]).toPandas())
    for _, part in rows.groupby(["population_year", "gdp_year"]):
        x = part[["z_population", "z_gdp", "z_per_capita"]].to_numpy()
        own = part["cluster"].to_numpy()
        means = np.array([x[own == c].mean(axis=0) for c in range(4)])
        d = ((x[:, None] - means) ** 2).sum(axis=2)
        mine = d[np.arange(len(x)), own]
        assert (mine <= d.min(axis=1) + 1e-9).all()
        assert mine.sum() <= 1.05 * min(plain_kmeans_cost(x, 4, s) for s in range(10))


def plain_kmeans_cost(x, k, seed):
    draw = np.random.default_rng(seed)
    centres = x[[draw.integers(len(x))]]
    while len(centres) < k:
        d = ((x[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
        centres = np.vstack([centres, x[draw.choice(len(x), p=d / d.sum())]])
    while True:
        own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        new = np.array([x[own == c].mean(axis=0) if (own == c).any() else centres[c] for c in range(k)])
        if np.allclose(new, centres, atol=1e-12):
            return ((x - centres[own]) ** 2).sum()
        centres = new


def test_running_out_of_rounds_is_an_error(spark):
    points = spark.range(50).selectExpr("0L AS _key", "id AS _id", "sin(id) AS _z0", "cos(id) AS _z1", "id / 50 AS _z2")
    with pytest.raises(RuntimeError, match="still move"):
        clustering.kmeans_best_of_starts(points, {0: 4}, max_rounds=1)


def test_zero_population_gives_null_ratio_and_no_cluster(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)])
    rows = [(11, "AA", 1, 0, 10000000)] + fx.GOLDEN[1:]
    latest = facts.latest_facts(fx.golden_measures(spark, rows=rows), runs)
    out = {r.state_id: r for r in clustering.assign_profiles(indicators.ranked_facts(latest),
                                                              ["population_year", "gdp_year"]).collect()}
    assert out[11].gdp_per_capita is None and out[11].gdp_per_capita_rank is None
    assert (out[11].cluster, out[11].cluster_profile) == (-1, "sem_cluster")


def test_latest_facts_later_run_replaces_and_last_record_wins(spark):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "ok", 5, 2024, 2023), (3, "ok", 9, 2024, 2023)])
    rows = fx.measure_rows(spark, [
        (1, 1, "population", 1, "11", "Um", "100"), (2, 1, "gdp", 1, "11", "Um", "10"),
        (3, 2, "population", 1, "11", "Um", "200"), (4, 2, "gdp", 1, "11", "Um", "20"),
        (5, 2, "gdp", 2, "11", "Um", "30"),
        (6, 3, "population", 1, "11", "Um", "999"),     # run 3 lacks GDP for the place
    ])
    got = facts.latest_facts(rows, runs).collect()
    assert [(r.run_id, r.population, r.gdp_thousands) for r in got] == [(2, 200, 30.0)]
    pairs = facts.build_facts(rows, runs).where("run_id = 2").count()
    assert pairs == 2


def test_bucketed_dense_rank_equals_window(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice([None, 0.0, -5.5, 1e-9]) if rnd.random() < 0.1 else round(rnd.lognormvariate(8, 2), 2)
              for _ in range(3000)]
    values += [1234.5] * 200   # many equal values
    df = spark.createDataFrame([(i % 3, i, v) for i, v in enumerate(values)], "g int, id int, v double")
    got = dense_rank_desc(df, ["g"], "v", "r").select("id", "r")
    w = Window.partitionBy("g", F.col("v").isNull()).orderBy(F.col("v").desc())
    want = df.select("id", F.when(F.col("v").isNotNull(), F.dense_rank().over(w)).alias("r"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_line_numbers_follow_rank_order(spark):
    rows = [(1, r, f"c{i % 7}", i) for i, r in enumerate([3, 1, None, 2, 2, 1, None, 5000, 9000])]
    df = spark.createDataFrame(rows, "g int, rank int, code string, id int")
    got = line_numbers_by_rank(df, ["g"], "rank", [F.col("code").asc_nulls_last(), F.col("id")], "line")
    w = Window.partitionBy("g").orderBy(F.col("rank").asc_nulls_last(), F.col("code").asc_nulls_last(), "id")
    want = df.withColumn("line", F.row_number().over(w))
    assert sorted(got.select("id", "line").collect()) == sorted(want.select("id", "line").collect())


def test_top_places_cut_and_order(golden):
    top = indicators.top_places(golden["ind"], n=3).orderBy("position").collect()
    assert [(r.position, r.state_id) for r in top] == [(1, 42), (2, 41), (3, 32)]


def test_correlation_is_scale_free(golden):
    r1 = reports.population_gdp_correlation(golden["latest"]).first().pearson_r
    scaled = golden["latest"].withColumn("gdp_thousands", F.col("gdp_thousands") * 1000)
    r2 = reports.population_gdp_correlation(scaled).first().pearson_r
    assert -1 <= r1 <= 1 and r1 == pytest.approx(r2, rel=1e-9)
