"""The named jobs over a small folder of golden tables, with results worked out by hand."""

from __future__ import annotations

import json
from collections import Counter
from decimal import Decimal

import pytest

from regiostat import schemas
from regiostat.plans import queries
from regiostat.plans.model import FileModel
from tests import fixtures as fx

PROFILE = "perfil_%d_por_pib_per_capita"
# Per place: region name and GDP per capita.
SHOWN = {11: ("Alfa", 10000.0), 12: ("Alfa", 10000.0), 21: ("Beta", 20000.0), 22: ("Beta", 21000.0),
         31: ("Gama", 50000.0), 32: ("Gama", 52000.0), 41: ("Gama", 100000.0), 42: (None, 105000.0)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("golden"))
    bodies = {
        "regions": [{"id": r, "sigla": c, "nome": n} for r, c, n in fx.GOLDEN_REGIONS],
        "states": [{"id": s, "sigla": c, "nome": c, "regiao": {"id": r}} for s, c, r, _, _ in fx.GOLDEN],
        "population": [{"D1C": "Código", "V": "Valor"}] + [{"D1C": str(s), "V": str(p)} for s, _, _, p, _ in fx.GOLDEN],
        "gdp": [{"D1C": str(s), "V": str(g)} for s, _, _, _, g in fx.GOLDEN]}
    responses = [(i, 1, name, None, 1, 200, fx.T0, json.dumps(body)) for i, (name, body) in enumerate(bodies.items())]
    stored = [(5, 11, 2024, 2023, 1, Decimal("1.00"), None, None, None, None, fx.T0),
              (6, 11, 2012, 2011, 2, Decimal("2.00"), None, None, None, None, fx.T0)]
    for name, df in {
            "fetch_runs": fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023)]), "measure_rows": fx.golden_measures(spark),
            "place_feed": fx.golden_places(spark), "region_feed": fx.golden_regions(spark),
            "api_payloads": spark.createDataFrame(responses, schemas.API_PAYLOADS),
            "fact_store": spark.createDataFrame(stored, schemas.FACT_STORE)}.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_profiles_from_poorest_to_richest(spark, folder):
    found = sorted((r.cluster, r.cluster_profile, r.state_count, r.avg_gdp_per_capita)
                   for r in queries.cluster_profiles(spark, folder).collect())
    assert found == [(i, PROFILE % (i + 1), 2, mean) for i, mean in enumerate((10000.0, 20500.0, 51000.0, 102500.0))]


def test_archived_run_is_transformed_like_the_landed_rows(spark, folder):
    rows = {r.state_id: r for r in queries.transform_run(spark, folder).collect()}
    assert {s: (r.gdp_per_capita_rank, r.cluster + 1) for s, r in rows.items()} == fx.GOLDEN_EXPECTED
    assert tuple(rows[11])[:6] == (1, 2, 1, 3, 0, 11) and rows[11].population == 1_000_000


def test_missing_values_and_free_sql(spark, folder):
    nulls = {(r.table_name, r.column_name): (r.null_count, r.row_count) for r in queries.null_profile(spark, folder).collect()}
    assert len(nulls) == sum(map(len, schemas.INPUT_TABLES.values()))
    assert nulls["place_feed", "regiao"] == (1, 8) and nulls["fact_store", "cluster"] == (2, 2)
    assert nulls["measure_rows", "v"] == (0, 18) and nulls["api_payloads", "requested_year"] == (4, 4)
    found = queries.adhoc_sql(spark, folder, """
        SELECT r.region_name, count(*) AS n FROM latest_facts f JOIN places USING (state_id) JOIN regions r USING (region_id)
        GROUP BY r.region_name""").collect()
    assert Counter({r.region_name: r.n for r in found}) == Counter(n for n, _ in SHOWN.values() if n)


def test_outputs_made_from_kept_tables_do_not_clean_the_feeds_again(spark, small_dir):
    model = FileModel(spark, small_dir)
    model.keep_labelled()
    for table in (model.current_regions, model.current_places, model.ranked, model.indicators):
        read = table.inputFiles()
        assert read and not [f for f in read for feed in ("measure_rows", "place_feed", "region_feed") if feed in f]
