"""Cleaning of the landed feeds into typed rows.

Two modes exist because the warehouse path is stricter than the file path:

* lenient (file path): field values are trimmed, malformed ids drop the record;
* strict (warehouse path): values are kept as sent, incomplete records are
  skipped, and one malformed id or region fails the whole run.

Redelivered copies (same row_id / record_id) are removed first with a
map-side-combined aggregate on the id, which no hot key can skew. Run
metadata is attached by an equi-join on run_id; adaptive execution broadcasts
the runs when they are small and splits a run holding very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import (
    DECIMAL_TEXT,
    is_integer_text,
    is_json,
    is_json_object,
    json_member_text,
    parse_locale_number,
    strip_ws,
    truncated_id,
)

RUN_TAGS = ("started_at", "population_year", "gdp_year")


def ok_runs(fetch_runs: DataFrame) -> DataFrame:
    """Runs that finished successfully, with their start time and vintage."""
    return fetch_runs.where(F.col("status") == "ok").select("run_id", *RUN_TAGS)


def distinct_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Drop redelivered copies: rows equal in ``id_col`` are copies of one row."""
    return df.dropDuplicates([id_col])


def parsed_measure(rows: DataFrame, trim_names: bool) -> DataFrame:
    """Measure rows with the parsed place id, name and value (NULL where unreadable)."""
    name = strip_ws(F.col("d1n")) if trim_names else F.col("d1n")
    return rows.select(
        "*",
        truncated_id(F.col("d1c")).alias("state_id"),
        name.alias("state_name"),
        parse_locale_number(F.col("v")).alias("value"),
    )


MEASURE_COLUMNS = ("row_id", "run_id", "dataset", "pos", "state_id", "state_name", "value")


def clean_measure_tagged(measure_rows: DataFrame, fetch_runs: DataFrame, trim_names: bool = True,
                         copies: bool = False, further: tuple[str, ...] = ()) -> DataFrame:
    """Valid measure rows of successful runs, with the run's start time and vintage and ``further`` columns.

    ``copies`` leaves redelivered copies in, for callers whose result they
    cannot change; that saves a shuffle of all rows.
    """
    rows = measure_rows if copies else distinct_rows(measure_rows, "row_id")
    parsed = parsed_measure(rows.join(ok_runs(fetch_runs), "run_id"), trim_names)
    return (parsed.where(F.col("state_id").isNotNull() & F.col("value").isNotNull())
            .select(*MEASURE_COLUMNS, *RUN_TAGS, *further))


def clean_measure(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Lenient cleaning: one row per valid record (place id and value both readable).

    The header record drops out because its code is not a number; a place
    repeated within a payload keeps all its rows.
    """
    return clean_measure_tagged(measure_rows, fetch_runs).select(*MEASURE_COLUMNS)


def measure_rejects(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Records of successful runs that cleaning drops, with the reason.

    ``bad_place`` when the code is not a place id (headers and NULL codes
    included), else ``bad_value`` when the value is not a number.
    """
    reason = (F.when(F.col("state_id").isNull(), F.lit("bad_place"))
              .when(F.col("value").isNull(), F.lit("bad_value")))
    rejects = (parsed_measure(measure_rows, trim_names=False).withColumn("reason", reason)
               .where(F.col("reason").isNotNull()).select("row_id", "run_id", "dataset", "pos", "d1c", "v", "reason"))
    # Few rows are rejected, so copies are removed among these only.
    return distinct_rows(rejects, "row_id").join(ok_runs(fetch_runs).select("run_id"), "run_id", "left_semi")


def measure_counts_by_run(measure_rows: DataFrame, copies: bool = False) -> DataFrame:
    """Per run, the distinct rows that lenient cleaning keeps for each measure, whatever the status.

    With ``copies``, redelivered copies count too: enough to tell whether there is any row, without a shuffle of all.
    """
    rows = measure_rows if copies else distinct_rows(measure_rows, "row_id")
    parsed = parsed_measure(rows, trim_names=False)
    valid = F.col("state_id").isNotNull() & F.col("value").isNotNull()
    return parsed.groupBy("run_id").agg(
        F.count_if(valid & (F.col("dataset") == "population")).alias("population_rows"),
        F.count_if(valid & (F.col("dataset") == "gdp")).alias("gdp_rows"),
    )


def run_guards(measure_rows: DataFrame, fetch_runs: DataFrame, copies: bool = False) -> DataFrame:
    """Per run: valid rows of each measure (with ``copies``, copies too) and whether facts may be built from it."""
    counts = measure_counts_by_run(measure_rows, copies)
    return (fetch_runs.select("run_id", "status")
            .join(counts, "run_id", "left")
            .select(
                "run_id", "status",
                F.coalesce("population_rows", F.lit(0)).alias("population_rows"),
                F.coalesce("gdp_rows", F.lit(0)).alias("gdp_rows"))
            .withColumn("passes", (F.col("status") == "ok")
                        & (F.col("population_rows") > 0) & (F.col("gdp_rows") > 0)))


def measure_strict_failures(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Successful runs that strict cleaning fails, with the measure(s) that had no valid row."""
    guards = run_guards(measure_rows, fetch_runs, copies=True).where(F.col("status") == "ok")
    empty = F.array_compact(F.array(
        F.when(F.col("population_rows") == 0, F.lit("population")),
        F.when(F.col("gdp_rows") == 0, F.lit("gdp"))))
    return (guards.where(~F.col("passes"))
            .select("run_id", F.array_join(empty, ",").alias("empty_measures")))


def clean_measure_strict_tagged(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    rows = clean_measure_tagged(measure_rows, fetch_runs, trim_names=False)
    per_run = rows.groupBy("run_id").agg(
        F.count_if(F.col("dataset") == "population").alias("p"),
        F.count_if(F.col("dataset") == "gdp").alias("g"))
    passing = per_run.where((F.col("p") > 0) & (F.col("g") > 0)).select("run_id")
    return rows.join(passing, "run_id", "left_semi")


def clean_measure_strict(measure_rows: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Strict cleaning: names untrimmed, and a run lacking a valid row of either measure gives nothing."""
    return clean_measure_strict_tagged(measure_rows, fetch_runs).select(*MEASURE_COLUMNS)


# ----------------------------------------------------------------- dimensions

def _feed_input(feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    runs = fetch_runs.where(F.col("status") == "ok").select("run_id")
    return distinct_rows(feed, "record_id").join(runs, "run_id", "left_semi")


def _of_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` of the given runs; only the run ids are held in memory."""
    return rows.join(runs.select("run_id").hint("shuffle_hash"), "run_id", "left_semi")


def _first_by_pos(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the record with the smallest payload position (record_id breaks ties); copies change nothing.

    Lists are reduced to these records before they meet their runs. A run may
    list every place, and all rows of a run come together in one task there.
    """
    best = F.min_by(F.struct(*values), F.struct("pos", "record_id")).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def clean_regions(region_feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Lenient region lists: per run and region id, the first valid record, untrimmed."""
    rows = (region_feed
            .withColumn("region_id", truncated_id(F.col("id_raw"), DECIMAL_TEXT, "int"))
            .where(F.col("nome").isNotNull() & F.col("region_id").isNotNull())
            .withColumnsRenamed({"sigla": "region_code", "nome": "region_name"}))
    return _of_runs(_first_by_pos(rows, ["run_id", "region_id"], ["region_code", "region_name"]), ok_runs(fetch_runs))


def _strict_split(flagged: DataFrame, fetch_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The successful runs without a breach, and a report of those that fail by one."""
    breaches = (flagged.where("_breach").groupBy("run_id")
                .agg(F.min_by("record_id", F.struct("pos", "record_id")).alias("record_id")))
    failures = _of_runs(breaches, ok_runs(fetch_runs))
    return ok_runs(fetch_runs).join(failures.select("run_id"), "run_id", "left_anti"), failures


def _flagged_regions(region_feed: DataFrame) -> DataFrame:
    considered = region_feed.where(
        F.col("id_raw").isNotNull() & F.col("nome").isNotNull() & (F.col("nome") != ""))
    return considered.withColumn("_breach", ~is_integer_text(F.col("id_raw")))


def strict_region_records(region_feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Complete region records of successful runs; ``_breach`` marks those that fail their run."""
    return _flagged_regions(_feed_input(region_feed, fetch_runs))


def clean_regions_strict_with_failures(region_feed: DataFrame, fetch_runs: DataFrame
                                       ) -> tuple[DataFrame, DataFrame]:
    flagged = _flagged_regions(region_feed)
    passing, failures = _strict_split(flagged, fetch_runs)
    rows = (flagged.withColumn("region_id", strip_ws(F.col("id_raw")).try_cast("int"))
            .withColumnsRenamed({"sigla": "region_code", "nome": "region_name"}))
    return _of_runs(_first_by_pos(rows, ["run_id", "region_id"], ["region_code", "region_name"]), passing), failures


def clean_regions_strict(region_feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Strict region lists: incomplete records skipped; a non-integer id fails its run."""
    return clean_regions_strict_with_failures(region_feed, fetch_runs)[0]


def lenient_region_id(regiao: F.Column) -> F.Column:
    """Region id of a place: the ``id`` member of a JSON object, read as a number and truncated."""
    return F.when(is_json_object(regiao),
                  truncated_id(json_member_text(regiao, "id"), DECIMAL_TEXT, "int"))


def clean_places(place_feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Lenient place lists: per run and place id, the first valid record, code and name trimmed."""
    rows = (place_feed
            .withColumn("state_id", truncated_id(F.col("id_raw")))
            .where(F.col("sigla").isNotNull() & F.col("nome").isNotNull()
                   & F.col("state_id").isNotNull())
            .select("run_id", "record_id", "pos", "state_id",
                    strip_ws(F.col("sigla")).alias("state_code"),
                    strip_ws(F.col("nome")).alias("state_name"),
                    lenient_region_id(F.col("regiao")).alias("region_id")))
    first = _first_by_pos(rows, ["run_id", "state_id"], ["state_code", "state_name", "region_id"])
    return _of_runs(first, ok_runs(fetch_runs))


def _strict_regiao_breach(regiao: F.Column) -> F.Column:
    """True when a place's region is neither empty nor an object with an integer id."""
    empty_array = F.coalesce(F.json_array_length(regiao) == 0, F.lit(False)) & is_json(regiao)
    empty_value = regiao.isNull() | strip_ws(regiao).isin("null", '""') | empty_array
    obj = is_json_object(regiao)
    rid = json_member_text(regiao, "id")
    bad_id = obj & rid.isNotNull() & ~is_integer_text(rid)
    return (~empty_value & ~obj) | bad_id


def _flagged_places(place_feed: DataFrame) -> DataFrame:
    considered = place_feed.where(
        F.col("id_raw").isNotNull()
        & F.col("sigla").isNotNull() & (F.col("sigla") != "")
        & F.col("nome").isNotNull() & (F.col("nome") != ""))
    breach = ~is_integer_text(F.col("id_raw")) | _strict_regiao_breach(F.col("regiao"))
    return considered.withColumn("_breach", breach)


def strict_place_records(place_feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Complete place records of successful runs; ``_breach`` marks those that fail their run."""
    return _flagged_places(_feed_input(place_feed, fetch_runs))


def clean_places_strict_with_failures(place_feed: DataFrame, fetch_runs: DataFrame
                                      ) -> tuple[DataFrame, DataFrame]:
    flagged = _flagged_places(place_feed)
    passing, failures = _strict_split(flagged, fetch_runs)
    rid = json_member_text(F.col("regiao"), "id")
    rows = flagged.select(
        "run_id", "record_id", "pos",
        strip_ws(F.col("id_raw")).try_cast("bigint").alias("state_id"),
        F.col("sigla").alias("state_code"),
        F.col("nome").alias("state_name"),
        F.when(is_json_object(F.col("regiao")), strip_ws(rid).try_cast("int")).alias("region_id"))
    first = _first_by_pos(rows, ["run_id", "state_id"], ["state_code", "state_name", "region_id"])
    return _of_runs(first, passing), failures


def clean_places_strict(place_feed: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Strict place lists: incomplete records skipped, values untrimmed, malformed ids fail the run."""
    return clean_places_strict_with_failures(place_feed, fetch_runs)[0]
