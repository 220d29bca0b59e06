"""Handing the current passenger lists back as manifest files, in the format in which manifests arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.operators.columns import col
from berth.plans.refresh import MANIFEST_RENAMES, RefreshSpec, transform
from berth.schema import CANONICAL_HEADER
from berth.session import new_scratch_path
from berth.sinks.tables import deal_by_value
from berth.sources import tables
from berth.sources.csv import read_csv


def export_manifests(warehouse: DataFrame, folder: str, tasks: int = 200, rows_per_file: int = 500_000) -> None:
    """Write every warehouse row to CSV files below ``folder``, one subfolder per voyage; earlier files there go.

    Files are comma-separated UTF-8 with the manifest header, CRLF line ends and
    every value in quotes. A large voyage gets several files. Numbers are written
    with all their digits. Rows without voyage share a subfolder.
    """
    fields = [col(MANIFEST_RENAMES.get(h, h)).cast("string").alias(h) for h in CANONICAL_HEADER]
    rows = warehouse.select(*fields, col("Voyage").alias("voyage_folder"))
    (
        deal_by_value(rows, ["voyage_folder"], CANONICAL_HEADER, tasks)
        .write.partitionBy("voyage_folder")
        .option("maxRecordsPerFile", rows_per_file)
        .options(header=True, quote='"', escape='"', quoteAll=True, emptyValue="", lineSep="\r\n")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .mode("overwrite")
        .csv(folder)
    )


def voyage_manifest_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the warehouse as manifest files and read these as the full refresh does."""
    folder = new_scratch_path(spark, "manifest-export")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    export_manifests(tables.warehouse_rows(spark, tables_dir), folder, tasks)
    return transform(read_csv(spark, folder), RefreshSpec(source_path=folder, table=""))
