"""A landing area whose readers see every landing whole or not at all.

Each landing copies its files into a folder of its own, byte for byte, and then adds
one entry to the area's commit log that names the list of these files. Nothing is
renamed or overwritten, so this works on object stores too, and readers that go by the
log keep finding the files of earlier landings, old contents included, until the entry
is there. A landing that was stopped is started again under its name: files that
have arrived are kept, the others are copied.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.sinks.commits import CommitLog
from berth.sources import csv as files_


def _log(spark: SparkSession, area: str) -> CommitLog:
    return CommitLog(spark, f"{area}/_landings")


def copy_into(files: DataFrame, area: str, landing: str) -> DataFrame:
    """Copy ``files`` (name, version, source) into the folder of ``landing``, where readers don't look yet.

    Of several versions of a name only the greatest is copied. A file that is there
    with its full size is not copied again. Returns (name, version, path, size_bytes, sha256),
    which copies when it is computed.
    """
    if not re.fullmatch(r"[\w.-]*\w", landing):
        raise ValueError(f"a landing is named with letters, digits, dots and dashes, not {landing!r}")
    settings = files_.storage_settings(files.sparkSession)
    folder = f"{files_._as_uri(files.sparkSession, area).rstrip('/')}/{landing}"
    latest = files.groupBy("name").agg(F.max("version").alias("version"), F.max_by("source", "version").alias("source"))
    kind = files.schema["version"].dataType.simpleString()
    # Ship this module and the copying by value, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(files_)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["path"] = folder + "/" + batch["name"].str.lstrip("/")
            copied = []
            for source, path in zip(batch["source"], batch["path"], strict=True):
                size = files_.file_size(path, settings)
                if size is not None and size == files_.file_size(source, settings):
                    copied.append((size, files_.file_digest(path, settings)))
                else:
                    copied.append(files_.copy_file(source, path, settings))
            batch[["size_bytes", "sha256"]] = copied
            yield batch[["name", "version", "path", "size_bytes", "sha256"]]

    return latest.repartition(files_.copying_tasks(files)).mapInPandas(copy, f"name string, version {kind}, path string, size_bytes long, sha256 string")


def land(files: DataFrame, area: str, landing: str) -> bool:
    """Land ``files`` (name, version, source) in ``area`` as ``landing``; does nothing if that has been completed.

    ``source`` is a file's path and ``name`` the name under which readers find it.
    Returns whether anything was landed.
    """
    spark = files.sparkSession
    log = _log(spark, area)
    entries = log.entries()
    if any(e["landing"] == landing for e in entries.values()):
        return False
    listed = f"{area}/_landings/lists/{landing}-{uuid.uuid4().hex[:12]}"
    copy_into(files, area, landing).withColumn("landing", F.lit(landing)).write.parquet(listed)
    number = max(entries, default=0) + 1
    while not log.add(number, {"landing": landing, "files": listed}):
        number += 1
        if any(e["landing"] == landing for e in log.entries(number - 2).values()):
            return False  # the same landing, started twice, was completed by the other run
    return True


def landed_files(spark: SparkSession, area: str) -> DataFrame | None:
    """(name, version, path, size_bytes, sha256, landing) of every file that readers find; None before the first landing.

    Of a name that landed several times, the greatest version counts, and the last landing of it.
    """
    entries = _log(spark, area).entries()
    if not entries:
        return None
    order = spark.createDataFrame([(e["landing"], n) for n, e in entries.items()], "landing string, number long")
    listed = spark.read.parquet(*[e["files"] for e in entries.values()]).join(F.broadcast(order), "landing")
    columns = ["version", "path", "size_bytes", "sha256", "landing"]
    latest = listed.groupBy("name").agg(F.max_by(F.struct(*columns), F.struct("version", "number")).alias("file"))
    return latest.select("name", "file.*")
