"""Scans of the raw inputs.

:class:`RawTables` reads one folder holding each landed table as ``<name>.parquet`` (a file or a
folder of part files). The generic readers below cover the other landing styles: recursive Parquet
folders with the file name as a column, one JSON document per file, and CSV.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gamepulse.functions import parse_instant
from gamepulse.session import completed_subfolders
from gamepulse.sources import schemas


# When a row of each collected table landed; the other tables are there from the start.
LANDED_AT = {
    "live_readings": "recorded_at", "backfill_readings": "ingested_at", "price_history": "fetched_at_utc",
    "app_details": "fetched_at_utc", "user_reviews": "fetched_at", "critic_reviews": "fetched_at_utc",
    "monthly_scrape": "fetched_at_utc", "ingestion_log": "run_timestamp",
}


def landed_at(name: str) -> Column:
    """The instant at which a row of a collected table landed."""
    column = F.col(LANDED_AT[name])
    return parse_instant(column) if isinstance(schemas.RAW_TABLES[name][LANDED_AT[name]].dataType, StringType) else column


def land_arrivals(raw: RawTables, since: dt.datetime, folder: str) -> None:
    """Land what ``raw`` has got since an instant as new files: ``<folder>/<table>/attempt-*/fetch_date=<UTC day>``.

    Rows whose landing time can't be read count as new. A table that is there already is left alone, so a
    run that stopped midway lands the rest.
    """
    for name in LANDED_AT:
        if completed_subfolders(raw.spark, f"{folder}/{name}"):
            continue
        is_new = F.coalesce(landed_at(name) >= F.lit(since), F.lit(True))
        (raw.table(name).where(is_new).withColumn("fetch_date", F.to_date(landed_at(name))).repartition("fetch_date")
         .write.partitionBy("fetch_date").parquet(f"{folder}/{name}/attempt-{uuid.uuid4().hex[:12]}"))


class RawTables:
    """Landed raw tables under ``root``, each read with its explicit schema.

    With ``landed_before`` only what had landed before that instant is there, as an earlier build saw it.
    ``arrivals`` is a folder with files that landed since, as :func:`land_arrivals` leaves them; their rows
    are added. So the collected tables can be read from the old files and the new ones together.
    """

    def __init__(self, spark: SparkSession, root: str, landed_before: dt.datetime | None = None,
                 arrivals: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed_before = landed_before
        self.arrivals = arrivals

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        rows = self.spark.read.schema(schemas.RAW_TABLES[name]).parquet(self.path(name))
        if self.landed_before is not None and name in LANDED_AT:
            rows = rows.where(landed_at(name) < F.lit(self.landed_before))
        if self.arrivals is not None:
            rows = rows.unionByName(self.arrived(name))
        # Price histories repeat themselves and pack very well: one file holds more text than a task should parse.
        # The number of tasks is given, because adaptive execution would join them again by compressed size.
        return rows.repartition(self.spark.sparkContext.defaultParallelism, "source_file") if name == "price_history" else rows

    def arrived(self, name: str) -> DataFrame:
        """The rows of ``arrivals`` alone."""
        schema = schemas.RAW_TABLES[name]
        files = completed_subfolders(self.spark, f"{self.arrivals}/{name}") if self.arrivals else []
        if not files:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(files[0]).select(*schema.fieldNames())

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


def read_parquet_files(spark: SparkSession, path: str, schema: StructType | None = None,
                       merge_schema: bool = False, file_column: str = "source_file") -> DataFrame:
    """Recursive Parquet scan keeping each row's file path.

    With an explicit schema the scan reads only those columns; ``merge_schema`` unions differing
    file schemas by column name instead.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    df = reader.parquet(path)
    return df.withColumn(file_column, F.col("_metadata.file_path"))


def read_json_documents(spark: SparkSession, path: str, schema: StructType | None = None,
                        file_column: str = "source_file") -> DataFrame:
    """One row per JSON file. With a schema only the named fields are parsed (nested parts that should
    stay unparsed can be declared as strings); without one the schema is inferred and merged."""
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path).withColumn(file_column, F.col("_metadata.file_path"))


def read_csv_table(spark: SparkSession, path: str, all_text: bool = False,
                   columns: list[str] | None = None) -> DataFrame:
    """CSV with a header row; either every column as text or an inferred schema."""
    reader = spark.read.option("header", "true")
    if all_text and columns:
        reader = reader.schema(StructType([StructField(c, StringType(), True) for c in columns]))
    elif not all_text:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_log_table(spark: SparkSession, location: str, table: str,
                   properties: dict[str, str] | None = None) -> DataFrame:
    """Read-only scan of one pipeline log table (ingestion_log, stage_runs or build_results).

    ``location`` is either a JDBC URL (the operational database holding the logs) or a folder where
    the logs are exported as ``<table>.parquet``.
    """
    if location.startswith("jdbc:"):
        return spark.read.jdbc(location, table, properties=properties or {})
    return spark.read.schema(schemas.RAW_TABLES[table]).parquet(f"{location.rstrip('/')}/{table}.parquet")
