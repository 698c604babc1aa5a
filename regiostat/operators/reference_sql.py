"""Reference SQL (DuckDB dialect) stating what the operators compute, for tests.

Each constant is a complete query over the input tables registered as views
under their own names. The SQL takes an independent route: copies are
removed with DISTINCT over whole rows, keep-first and keep-last use
row_number windows, and ranks use the plain window functions.
"""

from __future__ import annotations

_WS = r"[ \t\n\r\f\x0B]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _number(v: str) -> str:
    rest = f"replace(replace({_strip(v)}, '.', ''), ',', '.')"
    return (f"(CASE WHEN regexp_matches({rest}, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') "
            f"THEN TRY_CAST({rest} AS DOUBLE) END)")


def _trunc_id(x: str, type_: str = "BIGINT") -> str:
    s = _strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^-?[0-9]+(\\.[0-9]*)?$') "
            f"THEN TRY_CAST(regexp_extract({s}, '^(-?[0-9]+)', 1) AS {type_}) END)")


def _int_text(x: str) -> str:
    return f"regexp_matches({_strip(x)}, '^[-+]?[0-9]+$')"


def _json_obj(x: str) -> str:
    return f"(CASE WHEN json_valid({x}) AND json_type({x}) = 'OBJECT' THEN {x} END)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


OK_RUNS = ("ok_runs AS (SELECT run_id, started_at, population_year, gdp_year "
           "FROM fetch_runs WHERE status = 'ok')")
MEASURE_PARSED = (
    "m_parsed AS (SELECT d.*, "
    f"{_trunc_id('d1c')} AS state_id, {_strip('d1n')} AS name_trimmed, {_number('v')} AS value "
    "FROM (SELECT DISTINCT * FROM measure_rows) d)")
CLEAN_ROWS = (
    "cm AS (SELECT p.row_id, p.run_id, p.dataset, p.pos, p.state_id, p.name_trimmed AS state_name, "
    "p.d1n AS raw_name, p.value, r.started_at, r.population_year, r.gdp_year "
    "FROM m_parsed p JOIN ok_runs r USING (run_id) "
    "WHERE p.state_id IS NOT NULL AND p.value IS NOT NULL)")
CLEAN_BASE = (OK_RUNS, MEASURE_PARSED, CLEAN_ROWS)

PARSE_LOCALE_NUMBERS_SQL = _with(MEASURE_PARSED) + "SELECT row_id, v, value FROM m_parsed"

CLEAN_MEASURE_SQL = _with(*CLEAN_BASE) + (
    "SELECT row_id, run_id, dataset, pos, state_id, state_name, value FROM cm")

STRICT_RUNS = (
    "strict_ok AS (SELECT run_id FROM cm GROUP BY run_id "
    "HAVING count(*) FILTER (WHERE dataset = 'population') > 0 "
    "AND count(*) FILTER (WHERE dataset = 'gdp') > 0)")
CLEAN_MEASURE_STRICT_SQL = _with(*CLEAN_BASE, STRICT_RUNS) + (
    "SELECT row_id, run_id, dataset, pos, state_id, raw_name AS state_name, value "
    "FROM cm WHERE run_id IN (SELECT run_id FROM strict_ok)")

MEASURE_REJECTS_SQL = _with(OK_RUNS, MEASURE_PARSED) + (
    "SELECT row_id, run_id, dataset, pos, d1c, v, "
    "CASE WHEN state_id IS NULL THEN 'bad_place' ELSE 'bad_value' END AS reason "
    "FROM m_parsed WHERE run_id IN (SELECT run_id FROM ok_runs) "
    "AND (state_id IS NULL OR value IS NULL)")

RUN_GUARDS_SQL = _with(MEASURE_PARSED) + (
    "SELECT f.run_id, f.status, "
    "CAST(count(p.row_id) FILTER (WHERE p.dataset = 'population' AND p.state_id IS NOT NULL "
    "AND p.value IS NOT NULL) AS BIGINT) AS population_rows, "
    "CAST(count(p.row_id) FILTER (WHERE p.dataset = 'gdp' AND p.state_id IS NOT NULL "
    "AND p.value IS NOT NULL) AS BIGINT) AS gdp_rows, "
    "(f.status = 'ok' AND population_rows > 0 AND gdp_rows > 0) AS passes "
    "FROM fetch_runs f LEFT JOIN m_parsed p USING (run_id) GROUP BY f.run_id, f.status")

BUILD_FACTS_SQL = _with(*CLEAN_BASE) + (
    "SELECT p.run_id, p.row_id AS pop_row_id, g.row_id AS gdp_row_id, p.state_id, p.state_name, "
    "p.population_year, p.gdp_year, CAST(trunc(p.value) AS BIGINT) AS population, "
    "g.value AS gdp_thousands, "
    "CASE WHEN trunc(p.value) = 0 THEN NULL ELSE g.value * 1000 / CAST(trunc(p.value) AS BIGINT) END "
    "AS gdp_per_capita "
    "FROM cm p JOIN cm g ON p.run_id = g.run_id AND p.state_id = g.state_id "
    "WHERE p.dataset = 'population' AND g.dataset = 'gdp'")

LATEST = (
    "last_rows AS (SELECT *, row_number() OVER (PARTITION BY run_id, state_id, dataset "
    "ORDER BY pos DESC) AS rn FROM cm)",
    "per_run AS (SELECT run_id, state_id, started_at, population_year, gdp_year, "
    "max(CASE WHEN dataset = 'population' THEN value END) AS pop, "
    "max(CASE WHEN dataset = 'gdp' THEN value END) AS gdp "
    "FROM last_rows WHERE rn = 1 GROUP BY ALL HAVING count(*) = 2)",
    "chosen AS (SELECT *, row_number() OVER (PARTITION BY state_id, population_year, gdp_year "
    "ORDER BY started_at DESC, run_id DESC) AS rk FROM per_run)",
    "latest AS (SELECT state_id, population_year, gdp_year, run_id, "
    "CAST(trunc(pop) AS BIGINT) AS population, gdp AS gdp_thousands, "
    "CASE WHEN trunc(pop) = 0 THEN NULL ELSE gdp * 1000 / CAST(trunc(pop) AS BIGINT) END AS gdp_per_capita "
    "FROM chosen WHERE rk = 1)",
)
RANKED = (
    "ranked AS (SELECT *, CAST(CASE WHEN gdp_per_capita IS NULL THEN NULL ELSE dense_rank() OVER "
    "(PARTITION BY population_year, gdp_year, gdp_per_capita IS NULL "
    "ORDER BY gdp_per_capita DESC) END AS INTEGER) AS gdp_per_capita_rank FROM latest)")
FACT_BASE = (*CLEAN_BASE, *LATEST)

LATEST_FACTS_SQL = _with(*FACT_BASE) + (
    "SELECT state_id, population_year, gdp_year, run_id, population, gdp_thousands, gdp_per_capita "
    "FROM latest")

PER_CAPITA_RANK_SQL = _with(*FACT_BASE, RANKED) + (
    "SELECT state_id, population_year, gdp_year, gdp_per_capita, gdp_per_capita_rank FROM ranked")

STORAGE_ROUNDING_SQL = _with(*FACT_BASE) + (
    "SELECT state_id, population_year, gdp_year, gdp_thousands, gdp_per_capita, "
    "CAST(CAST(CAST(gdp_thousands AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS gdp_thousands_stored, "
    "CAST(CAST(CAST(gdp_per_capita AS VARCHAR) AS DECIMAL(38,10)) AS DECIMAL(18,2)) AS gdp_per_capita_stored "
    "FROM latest")

STANDARDIZE_FEATURES_SQL = _with(*FACT_BASE) + """,
valid AS (SELECT * FROM latest WHERE population IS NOT NULL AND gdp_thousands IS NOT NULL
          AND gdp_per_capita IS NOT NULL),
stats AS (SELECT population_year, gdp_year,
          avg(population) AS m0, stddev_pop(population) AS s0,
          avg(gdp_thousands) AS m1, stddev_pop(gdp_thousands) AS s1,
          avg(gdp_per_capita) AS m2, stddev_pop(gdp_per_capita) AS s2
          FROM valid GROUP BY ALL)
SELECT state_id, population_year, gdp_year,
       CASE WHEN s0 = 0 THEN 0.0 ELSE (population - m0) / s0 END AS z_population,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (gdp_thousands - m1) / s1 END AS z_gdp,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (gdp_per_capita - m2) / s2 END AS z_per_capita
FROM valid JOIN stats USING (population_year, gdp_year)
"""

MEASURE_REVISIONS_SQL = _with(*CLEAN_BASE) + """,
yr AS (SELECT *, CASE WHEN dataset = 'population' THEN population_year ELSE gdp_year END AS year,
       row_number() OVER (PARTITION BY run_id, state_id, dataset ORDER BY pos DESC) AS rn FROM cm),
kept AS (SELECT * FROM yr WHERE rn = 1),
ordered AS (SELECT *, row_number() OVER (PARTITION BY state_id, dataset, year ORDER BY started_at, run_id) AS a,
            row_number() OVER (PARTITION BY state_id, dataset, year ORDER BY started_at DESC, run_id DESC) AS b
            FROM kept)
SELECT state_id, dataset, year, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       max(CASE WHEN a = 1 THEN value END) AS first_value,
       max(CASE WHEN b = 1 THEN value END) AS last_value,
       max(CASE WHEN b = 1 THEN run_id END) AS last_run_id
FROM ordered GROUP BY state_id, dataset, year
"""

POPULATION_GDP_CORRELATION_SQL = _with(*FACT_BASE) + """
SELECT population_year, gdp_year,
       CAST(count(*) FILTER (WHERE population IS NOT NULL AND gdp_thousands IS NOT NULL) AS BIGINT) AS n,
       CASE WHEN n >= 2 AND var_pop(population) > 0 AND var_pop(gdp_thousands) > 0
            THEN corr(population, gdp_thousands) END AS pearson_r
FROM latest GROUP BY population_year, gdp_year
"""

# ---------------------------------------------------------------- dimensions

REGION_ROWS = (
    "reg AS (SELECT f.*, " + _trunc_id("f.id_raw", "INTEGER") + " AS region_id "
    "FROM (SELECT DISTINCT * FROM region_feed) f JOIN ok_runs r USING (run_id))")
CLEAN_REGIONS = (
    "clean_regions AS (SELECT run_id, region_id, sigla AS region_code, nome AS region_name FROM "
    "(SELECT *, row_number() OVER (PARTITION BY run_id, region_id ORDER BY pos, record_id) AS rn "
    "FROM reg WHERE nome IS NOT NULL AND region_id IS NOT NULL) WHERE rn = 1)")
CLEAN_REGIONS_SQL = _with(OK_RUNS, REGION_ROWS, CLEAN_REGIONS) + "SELECT * FROM clean_regions"

REGION_STRICT = (
    "reg_c AS (SELECT * FROM reg WHERE id_raw IS NOT NULL AND nome IS NOT NULL AND nome <> '')",
    f"reg_bad AS (SELECT DISTINCT run_id FROM reg_c WHERE NOT {_int_text('id_raw')})",
    "strict_regions AS (SELECT run_id, region_id, sigla AS region_code, nome AS region_name FROM "
    "(SELECT *, row_number() OVER (PARTITION BY run_id, region_id ORDER BY pos, record_id) AS rn "
    "FROM reg_c WHERE run_id NOT IN (SELECT run_id FROM reg_bad)) WHERE rn = 1)",
)
CLEAN_REGIONS_STRICT_SQL = _with(OK_RUNS, REGION_ROWS, *REGION_STRICT) + "SELECT * FROM strict_regions"

PLACE_ROWS = (
    "pl AS (SELECT f.*, " + _trunc_id("f.id_raw") + " AS state_id, "
    + _trunc_id("json_extract_string(" + _json_obj("f.regiao") + ", '$.id')", "INTEGER")
    + " AS lenient_region FROM (SELECT DISTINCT * FROM place_feed) f JOIN ok_runs r USING (run_id))")
CLEAN_PLACES = (
    "clean_places AS (SELECT run_id, state_id, " + _strip("sigla") + " AS state_code, "
    + _strip("nome") + " AS state_name, lenient_region AS region_id FROM "
    "(SELECT *, row_number() OVER (PARTITION BY run_id, state_id ORDER BY pos, record_id) AS rn "
    "FROM pl WHERE sigla IS NOT NULL AND nome IS NOT NULL AND state_id IS NOT NULL) WHERE rn = 1)")
CLEAN_PLACES_SQL = _with(OK_RUNS, PLACE_ROWS, CLEAN_PLACES) + "SELECT * FROM clean_places"

_OBJ_ID = "json_extract_string(" + _json_obj("regiao") + ", '$.id')"
PLACE_STRICT = (
    "pl_c AS (SELECT *, " + _json_obj("regiao") + " IS NOT NULL AS is_obj, " + _OBJ_ID + " AS rid "
    "FROM pl WHERE id_raw IS NOT NULL AND sigla IS NOT NULL AND sigla <> '' "
    "AND nome IS NOT NULL AND nome <> '')",
    "pl_bad AS (SELECT DISTINCT run_id FROM pl_c WHERE NOT " + _int_text("id_raw") + " OR "
    "(NOT (regiao IS NULL OR " + _strip("regiao") + " IN ('null', '\"\"', '[]')) AND NOT is_obj) OR "
    "(is_obj AND rid IS NOT NULL AND NOT " + _int_text("rid") + "))",
    "strict_places AS (SELECT run_id, CAST(" + _strip("id_raw") + " AS BIGINT) AS state_id, "
    "sigla AS state_code, nome AS state_name, "
    "CASE WHEN is_obj THEN TRY_CAST(" + _strip("rid") + " AS INTEGER) END AS region_id FROM "
    "(SELECT *, row_number() OVER (PARTITION BY run_id, CAST(" + _strip("id_raw") + " AS BIGINT) "
    "ORDER BY pos, record_id) AS rn FROM pl_c WHERE run_id NOT IN (SELECT run_id FROM pl_bad)) WHERE rn = 1)",
)
CLEAN_PLACES_STRICT_SQL = _with(OK_RUNS, PLACE_ROWS, *PLACE_STRICT) + "SELECT * FROM strict_places"

CURRENT = (
    "current_regions AS (SELECT region_id, region_code, region_name, run_id FROM "
    "(SELECT c.*, row_number() OVER (PARTITION BY region_id ORDER BY f.started_at DESC, c.run_id DESC) AS rn "
    "FROM clean_regions c JOIN fetch_runs f USING (run_id)) WHERE rn = 1)",
    "current_places AS (SELECT state_id, state_code, state_name, region_id, run_id FROM "
    "(SELECT c.*, row_number() OVER (PARTITION BY state_id ORDER BY f.started_at DESC, c.run_id DESC) AS rn "
    "FROM clean_places c JOIN fetch_runs f USING (run_id)) WHERE rn = 1)",
)
DIM_BASE = (OK_RUNS, REGION_ROWS, CLEAN_REGIONS, PLACE_ROWS, CLEAN_PLACES, *CURRENT)
CURRENT_REGIONS_SQL = _with(*DIM_BASE) + "SELECT * FROM current_regions"
CURRENT_PLACES_SQL = _with(*DIM_BASE) + "SELECT * FROM current_places"

UPSERTED = (
    "up_regions AS (SELECT region_id, region_code, region_name FROM "
    "(SELECT c.*, row_number() OVER (PARTITION BY region_id ORDER BY f.started_at DESC, c.run_id DESC) AS rn "
    "FROM strict_regions c JOIN fetch_runs f USING (run_id)) WHERE rn = 1)",
    "up_places AS (SELECT state_id, state_code, state_name, region_id FROM "
    "(SELECT c.*, row_number() OVER (PARTITION BY state_id ORDER BY f.started_at DESC, c.run_id DESC) AS rn "
    "FROM strict_places c JOIN fetch_runs f USING (run_id)) WHERE rn = 1)",
)
STRICT_DIM_BASE = (OK_RUNS, REGION_ROWS, *REGION_STRICT, PLACE_ROWS, *PLACE_STRICT, *UPSERTED)
UPSERT_REGIONS_SQL = _with(*STRICT_DIM_BASE) + "SELECT * FROM up_regions"
UPSERT_PLACES_SQL = _with(*STRICT_DIM_BASE) + "SELECT * FROM up_places"

# ---------------------------------------------------------------- indicators

INDICATORS = (
    "ind AS (SELECT k.state_id, p.state_code, p.state_name, p.region_id, r.region_code, r.region_name, "
    "k.population_year, k.gdp_year, k.population, k.gdp_thousands, k.gdp_per_capita, k.gdp_per_capita_rank "
    "FROM ranked k LEFT JOIN current_places p USING (state_id) "
    "LEFT JOIN current_regions r ON r.region_id = p.region_id)")
IND_BASE = (*FACT_BASE, RANKED, REGION_ROWS, CLEAN_REGIONS, PLACE_ROWS, CLEAN_PLACES, *CURRENT, INDICATORS)
INDICATORS_LEFT_SQL = _with(*IND_BASE) + "SELECT * FROM ind"

TOP_PLACES_SQL = _with(*IND_BASE) + """
SELECT population_year, gdp_year, CAST(position AS INTEGER) AS position, gdp_per_capita_rank, state_id,
       state_code, state_name, region_name, gdp_per_capita
FROM (SELECT *, row_number() OVER (PARTITION BY population_year, gdp_year
      ORDER BY gdp_per_capita_rank ASC NULLS LAST, state_code ASC NULLS LAST, state_id) AS position FROM ind)
WHERE position <= 15
"""

REGIONAL_SUMMARY_SQL = _with(*IND_BASE) + """
SELECT population_year, gdp_year, region_id, region_code, region_name,
       CAST(sum(population) AS BIGINT) AS population, sum(gdp_thousands) AS gdp_thousands,
       avg(gdp_per_capita) AS avg_gdp_per_capita, CAST(count(*) AS BIGINT) AS state_count
FROM ind WHERE region_id IS NOT NULL
GROUP BY population_year, gdp_year, region_id, region_code, region_name
"""

REGION_POP = ("rp AS (SELECT population_year, gdp_year, region_name, CAST(sum(population) AS BIGINT) AS population "
              "FROM ind WHERE region_name IS NOT NULL GROUP BY ALL)")
REGION_POPULATION_SQL = _with(*IND_BASE, REGION_POP) + (
    "SELECT *, round_even(population / 100000.0, 0) / 10 AS population_millions FROM rp")
REGION_POPULATION_SHARE_SQL = _with(*IND_BASE, REGION_POP) + (
    "SELECT population_year, gdp_year, region_name, population, "
    "round_even(10 * (100.0 * population / sum(population) OVER (PARTITION BY population_year, gdp_year)), 0) "
    "/ 10 AS percent FROM rp")
REGION_MEAN_GDP_SQL = _with(*IND_BASE) + (
    "SELECT population_year, gdp_year, region_name, avg(gdp_thousands) AS mean_gdp_thousands, "
    "round_even(10 * (avg(gdp_thousands) / 1000000.0), 0) / 10 AS mean_gdp_billions "
    "FROM ind WHERE region_name IS NOT NULL GROUP BY ALL")
PLACE_POPULATION_SQL = _with(*IND_BASE) + (
    "SELECT population_year, gdp_year, state_id, state_code, population, "
    "population / 1000000.0 AS population_millions FROM ind")
PLACE_GDP_SQL = _with(*IND_BASE) + (
    "SELECT population_year, gdp_year, state_id, state_code, gdp_thousands, "
    "round_even(gdp_thousands / 1000.0, 0) AS gdp_millions FROM ind")
PLACE_PER_CAPITA_SQL = _with(*IND_BASE) + (
    "SELECT population_year, gdp_year, state_id, state_code, region_name, gdp_per_capita FROM ind")
POPULATION_VS_GDP_SQL = _with(*IND_BASE) + (
    "SELECT population_year, gdp_year, state_id, state_code, region_name, "
    "round_even(10 * (population / 1000000.0), 0) / 10 AS population_millions, "
    "round_even(gdp_thousands / 1000.0, 0) AS gdp_millions FROM ind")
DISTINCT_PLACES_BY_REGION_SQL = _with(*IND_BASE) + (
    "SELECT population_year, gdp_year, region_id, region_name, "
    "CAST(count(DISTINCT state_id) AS BIGINT) AS places_approx FROM ind GROUP BY ALL")

FACTS_KNOWN = (
    "known AS (SELECT state_id, population_year, gdp_year, population, gdp_thousands, gdp_per_capita, "
    "gdp_per_capita_rank FROM ranked WHERE state_id IN (SELECT state_id FROM up_places))")
KNOWN_BASE = (*FACT_BASE, RANKED, REGION_ROWS, *REGION_STRICT, PLACE_ROWS, *PLACE_STRICT, *UPSERTED,
              FACTS_KNOWN)
FACTS_KNOWN_PLACES_SQL = _with(*KNOWN_BASE) + "SELECT * FROM known"

FACT_SURROGATE_KEYS_SQL = _with(*KNOWN_BASE) + (
    "SELECT k.state_id, k.population_year, k.gdp_year, "
    "coalesce(s.fact_id, k.state_id * 100000000 + k.population_year * 10000 + k.gdp_year) AS fact_id, "
    "s.fact_id IS NULL AS is_new FROM known k LEFT JOIN fact_store s "
    "ON s.state_id = k.state_id AND s.population_year = k.population_year AND s.gdp_year = k.gdp_year")

INDICATORS_NOTEBOOK_SQL = _with(OK_RUNS, REGION_ROWS, *REGION_STRICT, PLACE_ROWS, *PLACE_STRICT, *UPSERTED) + (
    "SELECT f.*, p.state_code, p.state_name, p.region_id, r.region_name FROM fact_store f "
    "LEFT JOIN up_places p USING (state_id) LEFT JOIN up_regions r ON r.region_id = p.region_id")

# ------------------------------------------------------------------ profiling

RUN_STAMPS_SQL = """
SELECT run_id, strftime(started_at, '%Y%m%d_%H%M%S') AS stamp,
       strftime(started_at, '%Y-%m-%dT%H:%M:%S') ||
       CASE WHEN microsecond(started_at) % 1000000 = 0 THEN ''
            ELSE '.' || lpad(CAST(microsecond(started_at) % 1000000 AS VARCHAR), 6, '0') END AS iso
FROM fetch_runs
"""

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_ids FROM {t}"
    for t, c in (("fetch_runs", "run_id"), ("measure_rows", "row_id"), ("place_feed", "record_id"),
                 ("region_feed", "record_id"), ("api_payloads", "payload_id"), ("fact_store", "fact_id")))

RUN_HEALTH_SQL = _with(MEASURE_PARSED) + """,
landed AS (SELECT run_id, count(*) AS landed_rows FROM measure_rows GROUP BY run_id),
d AS (SELECT run_id, count(*) AS distinct_rows,
      count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 2 HOUR) AS late_rows,
      count(*) FILTER (WHERE pos = 0) AS header_rows,
      count(*) FILTER (WHERE state_id IS NOT NULL AND value IS NOT NULL) AS kept_rows
      FROM m_parsed GROUP BY run_id)
SELECT f.run_id, f.kind, f.status,
       CAST(coalesce(landed_rows, 0) AS BIGINT) AS landed_rows,
       CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows,
       CAST(coalesce(header_rows, 0) AS BIGINT) AS header_rows,
       CAST(coalesce(kept_rows, 0) AS BIGINT) AS kept_rows,
       CAST(coalesce(distinct_rows, 0) - coalesce(kept_rows, 0) AS BIGINT) AS rejected_rows
FROM fetch_runs f LEFT JOIN landed USING (run_id) LEFT JOIN d USING (run_id)
"""

API_PAYLOAD_SOURCE_SQL = """
SELECT run_id, dataset, requested_year, page, payload_id, http_status,
       (http_status = 200 AND body IS NOT NULL) AS ok
FROM (SELECT *, row_number() OVER (PARTITION BY run_id, dataset, requested_year, page
      ORDER BY received_at DESC, payload_id DESC) AS rn FROM api_payloads) WHERE rn = 1
"""

READ_FACT_STORE_SQL = "SELECT * FROM fact_store"


STREAM_HOURLY_INTAKE_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, CAST(count(*) AS BIGINT) AS landed_rows,
       CAST(count(*) FILTER (WHERE landed_at > fetched_at + INTERVAL 2 HOUR) AS BIGINT) AS late_rows
FROM (SELECT DISTINCT * FROM measure_rows) GROUP BY 1
"""

ORACLES = {
    "stream_hourly_intake": STREAM_HOURLY_INTAKE_SQL,
    "stream_measure_intake": LATEST_FACTS_SQL,
    "parse_locale_numbers": PARSE_LOCALE_NUMBERS_SQL,
    "clean_measure": CLEAN_MEASURE_SQL,
    "clean_measure_strict": CLEAN_MEASURE_STRICT_SQL,
    "measure_rejects": MEASURE_REJECTS_SQL,
    "run_guards": RUN_GUARDS_SQL,
    "build_facts": BUILD_FACTS_SQL,
    "latest_facts": LATEST_FACTS_SQL,
    "per_capita_rank": PER_CAPITA_RANK_SQL,
    "storage_rounding": STORAGE_ROUNDING_SQL,
    "standardize_features": STANDARDIZE_FEATURES_SQL,
    "measure_revisions": MEASURE_REVISIONS_SQL,
    "population_gdp_correlation": POPULATION_GDP_CORRELATION_SQL,
    "clean_regions": CLEAN_REGIONS_SQL,
    "clean_regions_strict": CLEAN_REGIONS_STRICT_SQL,
    "clean_places": CLEAN_PLACES_SQL,
    "clean_places_strict": CLEAN_PLACES_STRICT_SQL,
    "current_regions": CURRENT_REGIONS_SQL,
    "current_places": CURRENT_PLACES_SQL,
    "upsert_regions": UPSERT_REGIONS_SQL,
    "upsert_places": UPSERT_PLACES_SQL,
    "indicators_left": INDICATORS_LEFT_SQL,
    "top_places": TOP_PLACES_SQL,
    "regional_summary": REGIONAL_SUMMARY_SQL,
    "region_population": REGION_POPULATION_SQL,
    "region_population_share": REGION_POPULATION_SHARE_SQL,
    "region_mean_gdp": REGION_MEAN_GDP_SQL,
    "place_population": PLACE_POPULATION_SQL,
    "place_gdp": PLACE_GDP_SQL,
    "place_per_capita": PLACE_PER_CAPITA_SQL,
    "population_vs_gdp": POPULATION_VS_GDP_SQL,
    "facts_known_places": FACTS_KNOWN_PLACES_SQL,
    "indicators_notebook": INDICATORS_NOTEBOOK_SQL,
    "run_stamps": RUN_STAMPS_SQL,
    "table_counts": TABLE_COUNTS_SQL,
    "run_health": RUN_HEALTH_SQL,
    "read_fact_store": READ_FACT_STORE_SQL,
}
