"""Indicators of chosen years from archived responses (all bodies are made up for the tests)."""

from __future__ import annotations

import json
import math

from regiostat import schemas
from regiostat.plans import years_job
from regiostat.sinks import archive
from tests import fixtures as fx

T0 = fx.T0


def responses(spark, rows):
    """rows: (payload_id, run_id, dataset, year, page, records or raw text)."""
    return spark.createDataFrame(
        [(pid, run, dataset, year, page, 503 if body is None else 200, T0,
          body if body is None or isinstance(body, str) else json.dumps(body))
         for pid, run, dataset, year, page, body in rows], schemas.API_PAYLOADS)


def measure(*pairs):
    return [{"D1C": place, "D1N": "n", "V": value} for place, value in pairs]


def test_each_record_falls_back_to_the_latest_run_that_has_it(spark, tmp_path):
    runs = fx.fetch_runs(spark, [(1, "ok", 0, 2024, 2023), (2, "ok", 5, 2024, 2023), (3, "failed", 9, 2024, 2023)])
    api = responses(spark, [
        (1, 1, "population", 2024, 1, measure(("11", "100"), ("12", "200"), ("13", "7"))),
        (2, 2, "population", 2024, 1, measure(("11", "110"), ("12", "n/d"), ("11", "120"))),
        (3, 1, "gdp", 2023, 1, measure(("11", "600,5"), ("12", "900"))),
        (4, 2, "gdp", 2022, 1, measure(("11", "1"), ("13", "1"))),                  # another year
        (5, 2, "gdp", 2023, 1, None), (6, 2, "gdp", 2023, 2, '[{"D1C": "12"'),       # failed, cut off
        (7, 3, "population", 2024, 1, measure(("11", "9"))),                        # failed run
        (8, 1, "states", None, 1, [{"id": 11, "sigla": "AA", "nome": "Um", "regiao": {"id": 1}},
                                   {"id": 12, "sigla": "AB", "nome": "Dois"}]),
        (9, 2, "states", None, 1, [{"id": "11", "sigla": "AA", "nome": " Um Novo ", "regiao": {"id": "1"}}]),
        (10, 1, "regions", None, 1, [{"id": 1, "sigla": "A", "nome": "Alfa"}])])
    path = f"{tmp_path}/responses"
    for _ in range(2):      # writing again replaces the folders
        archive.write_responses(api, path)
    chosen = archive.read_responses(spark, path, {"population": 2024, "gdp": 2023})
    plan = chosen._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "requested_year" in plan.split("PartitionFilters: [")[1].split("]")[0]

    rows = {r.state_id: r for r in years_job.indicators_for_years(chosen, runs, 2024, 2023).collect()}
    assert set(rows) == {11, 12}
    assert tuple(rows[11])[1:10] == ("AA", "Um Novo", 1, "A", "Alfa", 2024, 2023, 120, 600.5)
    assert math.isclose(rows[11].gdp_per_capita, 600500 / 120) and rows[11].gdp_per_capita_rank == 1
    assert tuple(rows[12])[1:10] == ("AB", "Dois", None, None, None, 2024, 2023, 200, 900.0)
    failed = {(r.payload_id, r.reason) for r in years_job.failed_responses(chosen).collect()}
    assert failed == {(5, "not_delivered"), (6, "unreadable")}
