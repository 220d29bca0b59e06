"""Readers for the Parquet tables an ingestion deployment exposes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw staging table: one text row per data line of a landed manifest."""
    return read_table(spark, tables_dir, "manifest_rows")


def manifest_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of landed manifest files that are not parsed yet."""
    return read_table(spark, tables_dir, "manifest_lines")


def file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing notifications sent by carriers."""
    return read_table(spark, tables_dir, "file_arrivals")


def warehouse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed warehouse table written by earlier loads."""
    return read_table(spark, tables_dir, "passenger_table")


def passenger_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections from the booking system (upserts and deletes)."""
    return read_table(spark, tables_dir, "passenger_changes")
