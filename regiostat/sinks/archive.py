"""Raw zone: every successful API response body kept unchanged, partitioned by dataset and run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat import schemas
from regiostat.functions.stamps import file_stamp

ARCHIVE_SCHEMA = "value string, dataset string, run_id long"


def archive_rows(api_payloads: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Successful responses (status 200, body present) with the run stamp and the file name."""
    runs = fetch_runs.select("run_id", file_stamp(F.col("started_at")).alias("stamp"))
    ok = api_payloads.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    name = F.concat_ws("_", F.col("dataset"), F.col("requested_year").cast("string"),
                       F.concat(F.lit("p"), F.col("page").cast("string")), F.col("stamp"))
    return (ok.join(runs, "run_id", "left")
            .select("payload_id", "requested_year", "page", "stamp",
                    F.concat(name, F.lit(".json")).alias("name"), "body", "dataset", "run_id"))


def write_archive(rows: DataFrame, path: str) -> None:
    """Write each response as a UTF-8 text file of its own, in a folder for its dataset and run.

    The first line holds the response's name and payload id; the body follows
    unchanged, closed by a line end. Writing a run again replaces its folders,
    so none of its earlier files stay.
    """
    heading = F.concat_ws(" ", "name", "payload_id")
    (rows.select(F.concat_ws("\n", heading, "body").alias("value"), "dataset", "run_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", 1)
     .partitionBy("dataset", "run_id").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived bodies, with the id, year, page and stamp that their first lines hold."""
    heading = F.substring_index("value", "\n", 1)

    def part(pattern: str):
        return F.nullif(F.regexp_extract(heading, pattern, 1), F.lit(""))

    body = F.substr("value", F.char_length(heading) + 2, F.char_length("value") - F.char_length(heading) - 2)
    return spark.read.schema(ARCHIVE_SCHEMA).text(path, wholetext=True).select(
        part(r" (-?\d+)$").cast("long").alias("payload_id"), "run_id", "dataset",
        part(r"_(-?\d+)_p-?\d+_").cast("int").alias("requested_year"),
        part(r"_p(-?\d+)_").cast("int").alias("page"), part(r"_(\d{8}_\d{6})\.json ").alias("stamp"),
        body.alias("body"))


def write_responses(api_payloads: DataFrame, path: str) -> None:
    """Write all responses in folders for their dataset and requested year, so that a scan skips other years."""
    api_payloads.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("dataset", "requested_year").parquet(path)


def read_responses(spark: SparkSession, path: str, years: dict[str, int]) -> DataFrame:
    """Archived responses: of the datasets in ``years`` only those for that year, of all others every one."""
    chosen = ~F.col("dataset").isin(*years)
    for dataset, year in years.items():
        chosen = chosen | ((F.col("dataset") == dataset) & (F.col("requested_year") == year))
    return spark.read.schema(schemas.API_PAYLOADS).parquet(path).where(chosen).select(*schemas.API_PAYLOADS.names)
