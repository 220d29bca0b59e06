"""Full refresh of a warehouse table from landed manifest CSV files.

The job reads header CSV files as text, replaces the target table with the
raw rows, repairs and renames the header, converts three columns with the
lenient rules and overwrites the target table partitioned by the ticket
class. Both writes replace, so running it again leaves the same table.

The CSV files are read once: opening and parsing many small files takes longer than
all other work. Their rows are kept in the shared folder, from where the raw and the typed
write take them, as a job cannot overwrite a table it is reading. Row counts are observed by
the raw write, and the split count is planning metadata, so neither costs a pass.
``raw_table=None`` skips the raw write for one scan and no shuffle.

``split_files`` reads the files with ``read_csv_split``: large files of any
delimiter, quote character and encoding are spread over many tasks and quoted line
breaks are still honoured, at the cost of the record scanner's shuffle. Spark's
multi-line reader (the default) reads each file in one task, which suits many
files of moderate size.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from berth.operators.columns import cast_columns, clean_header, move_last, rename_columns
from berth.schema import TYPED_CASTS
from berth.session import stored
from berth.sinks.tables import replace_table
from berth.sources.csv import read_csv, read_csv_split

LOG = logging.getLogger("berth.refresh")

# Header renames of a manifest file: the two family-count columns get short names.
MANIFEST_RENAMES = {"Siblings/Spouses Aboard": "SibSp", "Parents/Children Aboard": "Parch"}

SAME_AS_TARGET = "same as target"


@dataclass
class RefreshSpec:
    """What a full refresh reads and writes; nothing about the data is hard-coded."""

    source_path: str
    table: str
    files: Sequence[str] | None = None
    partition_column: str = "Pclass"
    raw_table: str | None = SAME_AS_TARGET
    renames: Mapping[str, str] = field(default_factory=lambda: dict(MANIFEST_RENAMES))
    casts: Mapping[str, str] = field(default_factory=lambda: dict(TYPED_CASTS))
    multi_line: bool = True
    split_files: bool = False
    #: Options of Spark's CSV reader; files read in splits take ``sep``, ``quote`` and ``encoding``.
    reader_options: Mapping[str, str] = field(default_factory=dict)
    #: Further folders to load in the same refresh, each with reader options of its own.
    more_sources: Mapping[str, Mapping[str, str]] = field(default_factory=dict)


@dataclass
class RefreshResult:
    table: DataFrame
    n_rows: int | None
    n_input_partitions: int
    preview: Row | None = None


def transform(raw: DataFrame, spec: RefreshSpec) -> DataFrame:
    """Header repair, renames, lenient casts, partition column last."""
    typed = cast_columns(rename_columns(clean_header(raw), spec.renames), spec.casts)
    return move_last(typed, spec.partition_column)


def _read_split(spark: SparkSession, folder: str, files: Sequence[str] | None, options: Mapping[str, str]) -> DataFrame:
    unknown = set(options) - {"sep", "quote", "escape", "encoding"}
    if unknown or options.get("escape", options.get("quote", '"')) != options.get("quote", '"'):
        raise ValueError(f"files read in splits take a delimiter, a quote character that escapes itself, and an encoding, not {dict(options)}")
    return read_csv_split(spark, folder, files, **{k: v for k, v in options.items() if k != "escape"})


def _read_sources(spark: SparkSession, spec: RefreshSpec) -> tuple[DataFrame, int]:
    """Rows of all sources, and the number of tasks that read their files, known from planning alone."""
    sources = [(spec.source_path, spec.files, spec.reader_options), *((folder, None, o) for folder, o in spec.more_sources.items())]
    rows, n_partitions = [], 0
    for folder, files, options in sources:
        if spec.split_files:
            part = _read_split(spark, folder, files, options)
            paths = [posixpath.join(folder, f) for f in files] if files else folder
            scan = spark.read.option("recursiveFileLookup", "true").text(paths)
        else:
            part = scan = read_csv(spark, folder, files, multi_line=spec.multi_line, **options)
        n_partitions += scan.rdd.getNumPartitions()
        rows.append(part)
    if len(rows) == 1:
        return rows[0], n_partitions
    return reduce(DataFrame.unionByName, map(clean_header, rows)), n_partitions


def full_refresh(spark: SparkSession, spec: RefreshSpec, log_preview: bool = False) -> RefreshResult:
    """Run the refresh described by ``spec``; returns the written table and run counts."""
    raw, n_input_partitions = _read_sources(spark, spec)
    n_rows = None
    raw_table = spec.table if spec.raw_table == SAME_AS_TARGET else spec.raw_table
    if raw_table:
        raw = stored(raw, "raw-rows")
        observation = Observation(f"raw_rows_{uuid.uuid4().hex[:8]}")
        replace_table(raw.observe(observation, F.count(F.lit(1)).alias("n_rows")), raw_table)
        n_rows = int(observation.get["n_rows"])
    typed = transform(raw, spec)
    preview = None
    if log_preview:
        preview = typed.head()
        LOG.info("first transformed row: %s", preview)
    written = replace_table(typed, spec.table, [spec.partition_column])
    LOG.info(
        "refreshed %s: %s rows read from %d input partitions", spec.table, n_rows, n_input_partitions
    )
    return RefreshResult(written, n_rows, n_input_partitions, preview)


def scheduled_refresh(
    spark: SparkSession,
    source_path: str,
    table: str,
    files: Sequence[str] | None = None,
    partition_column: str = "Pclass",
) -> RefreshResult:
    """Entry point for a scheduler: raw rows to the target, one logged row, partitioned overwrite.

    A failure is logged and raised to the caller; the run never ends quietly
    with a half-done table.
    """
    spec = RefreshSpec(source_path=source_path, table=table, files=files, partition_column=partition_column)
    try:
        return full_refresh(spark, spec, log_preview=True)
    except Exception:
        LOG.exception("manifest refresh of %s from %s failed", table, source_path)
        raise
