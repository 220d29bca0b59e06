"""Delimited-text sources: read header CSV files, land files into a cluster folder.

``read_csv`` reads every value as text (no inference): the header names
the columns, RFC 4180 quoting is honoured (doubled quotes, line breaks
inside quotes), empty fields become NULL, missing trailing fields are NULL
and surplus fields are dropped. With several files, every file's header must
equal the first one; Spark raises instead of silently aligning columns by
position.

``land_files`` copies files byte for byte into a new landing folder, many
files per task, the way DistCp does: bytes stream through executors in blocks
and never through the driver. It fails before copying anything when the
target folder exists.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from types import MappingProxyType

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from berth.session import stored
from berth.sources.lines import BOM
from berth.sources.records import scan_records

COPY_BLOCK_BYTES = 8 * 1024 * 1024
#: Files that a task copies, about. Starting a task takes as long as copying hundreds of small files.
FILES_PER_TASK = 1000


def read_csv(
    spark: SparkSession,
    source_path: str,
    files: Sequence[str] | None = None,
    sep: str = ",",
    multi_line: bool = True,
    check_headers: bool = True,
    **options: str,
) -> DataFrame:
    """Read header CSV files under ``source_path`` (or only ``files``, relative names) as text columns.

    ``multi_line`` is needed when quoted values hold line breaks; it makes
    each file one input split, so keep it off for single-line files that
    should be split across tasks.
    """
    paths: str | list[str]
    if files:
        paths = [posixpath.join(source_path, f) for f in files]
    else:
        paths = source_path
    settings = dict(
        header="true",
        sep=sep,
        quote='"',
        escape='"',
        multiLine=str(multi_line).lower(),
        inferSchema="false",
        enforceSchema=str(not check_headers).lower(),
        mode="PERMISSIVE",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )
    reader = spark.read.options(**settings | options)
    if not files:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.csv(paths)
    return raw.select(
        *[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns]
    )


def list_files(spark: SparkSession, source_path: str) -> DataFrame:
    """Paths and sizes of every file under ``source_path``, listed by a Spark job (no content read)."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source_path)
        .select("path", "length")
    )


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """Keys, endpoints and regions of object stores, as the session's Hadoop settings have them."""
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    names = ["access.key", "secret.key", "session.token", "endpoint", "endpoint.region", "connection.ssl.enabled"]
    settings = {f"fs.s3a.{n}": hadoop.get(f"fs.s3a.{n}") for n in names}
    accounts = hadoop.getPropsWithPrefix("fs.azure.account.key.")
    settings |= {f"fs.azure.account.key.{host}": accounts[host] for host in accounts}
    return {k: v for k, v in settings.items() if v}


def _filesystem(uri: str, settings: Mapping[str, str] = MappingProxyType({})):
    """File system and path of a Hadoop-style path string, without percent-decoding it.

    Spark and Hadoop print paths unescaped, so a literal '%2F' in a folder
    name must reach the file system as it is. ``settings`` are those of
    ``storage_settings``; what they lack is taken from the machine's environment.
    """
    from pyarrow import fs

    match = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?$", uri)
    if not match:
        return fs.LocalFileSystem(), uri
    scheme, host, path = match[1].lower(), match[2] or "", match[3] or "/"
    if scheme == "file":
        return fs.LocalFileSystem(), path
    if scheme in ("s3", "s3a", "s3n"):
        get = lambda name: settings.get(f"fs.s3a.{name}")
        plain = {"scheme": "http"} if get("connection.ssl.enabled") == "false" else {}
        options = {
            "access_key": get("access.key"),
            "secret_key": get("secret.key"),
            "session_token": get("session.token"),
            "endpoint_override": get("endpoint"),
            "region": get("endpoint.region"),
        }
        return fs.S3FileSystem(**{k: v for k, v in options.items() if v}, **plain), host + path
    if scheme in ("abfs", "abfss", "wasb", "wasbs"):
        container, _, account = host.partition("@")
        key = settings.get(f"fs.azure.account.key.{account}")
        return fs.AzureFileSystem(account_name=account.partition(".")[0], **({"account_key": key} if key else {})), container + path
    if scheme == "gs":
        return fs.GcsFileSystem(), host + path
    filesystem, _ = fs.FileSystem.from_uri(f"{scheme}://{host}/")
    return filesystem, path


def land_files(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Copy every file under ``source_path`` into the new folder ``target_path``.

    Relative paths are kept. Raises FileExistsError, before any copy, when
    the target exists. Files are copied to a folder beside the target, which gets
    the target's name when all are there, so the target is complete or absent.
    Returns (path, bytes) of the landed files.
    """
    from pyarrow import fs

    target_uri = _as_uri(spark, target_path).rstrip("/")
    settings = storage_settings(spark)
    target_fs, target_root = _filesystem(target_uri, settings)
    if target_fs.get_file_info(target_root).type != fs.FileType.NotFound:
        raise FileExistsError(f"landing target {target_path} already exists")
    source_uri = _as_uri(spark, source_path).rstrip("/")
    arriving = f".arriving-{uuid.uuid4().hex[:12]}"
    listing = _with_targets(list_files(spark, source_uri), source_uri, target_uri + arriving)
    # Ship the copy function by value so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    copied = listing.repartition(copying_tasks(listing)).mapInPandas(
        lambda batches: _copy_partition(batches, settings), schema="path string, bytes long"
    )
    copied = copied.checkpoint(eager=True)
    target_fs.move(target_root + arriving, target_root)
    return copied.select(F.replace("path", F.lit(target_uri + arriving), F.lit(target_uri)).alias("path"), "bytes")


def copying_tasks(files: DataFrame) -> int:
    """How many tasks copy ``files``: every core gets some, and none gets many."""
    return max(files.sparkSession.sparkContext.defaultParallelism, files.count() // FILES_PER_TASK)


def _as_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; without one it is on the default file system, as for Spark's own readers."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:/", path):
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS", "file:///")
    return default.rstrip("/") + posixpath.abspath(path) if default != "file:///" else f"file://{posixpath.abspath(path)}"


def _path_only(uri: str) -> str:
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", uri).strip("/")


def _with_targets(listing: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Map each listed file to the same relative path under the target folder."""
    above = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?/*" + _regex_escape(_path_only(source_root))
    relative = F.regexp_extract(F.col("path"), above + r"/+(.*)$", 1)
    return listing.select(
        F.col("path").alias("source"), F.concat(F.lit(target_root + "/"), relative).alias("target")
    )


def _regex_escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def _copy_partition(batches: Iterator[pd.DataFrame], settings: Mapping[str, str]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        landed = [(target, copy_file(source, target, settings)[0]) for source, target in zip(batch["source"], batch["target"])]
        yield pd.DataFrame(landed, columns=["path", "bytes"])


def copy_file(source: str, target: str, settings: Mapping[str, str]) -> tuple[int, str]:
    """Copy a file byte for byte, a block at a time; returns its size and SHA-256 digest."""
    src_fs, src_path = _filesystem(source, settings)
    dst_fs, dst_path = _filesystem(target, settings)
    dst_fs.create_dir(posixpath.dirname(dst_path), recursive=True)
    with src_fs.open_input_stream(src_path) as reader, dst_fs.open_output_stream(dst_path) as writer:
        return _stream(reader, writer.write)


def _stream(reader, take: Callable[[bytes], object]) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    while block := reader.read(COPY_BLOCK_BYTES):
        take(block)
        digest.update(block)
        size += len(block)
    return size, digest.hexdigest()


def file_size(path: str, settings: Mapping[str, str]) -> int | None:
    """Bytes of a file, or None if there is none."""
    files, at = _filesystem(path, settings)
    return files.get_file_info(at).size


def file_digest(path: str, settings: Mapping[str, str]) -> str:
    files, at = _filesystem(path, settings)
    with files.open_input_stream(at) as reader:
        return _stream(reader, lambda block: None)[1]


#: Bytes of a character in encodings whose line break takes as many.
WIDE_ENCODINGS = {"UTF-16": 2, "UTF-16LE": 2, "UTF-16BE": 2, "UTF-32": 4}
#: Consecutive pieces of a file that are put in order together at most, as a power of two.
STRETCH_BITS = 16


def read_text_lines(spark: SparkSession, path: str | Sequence[str], encoding: str = "UTF-8") -> DataFrame:
    """Lines of every text file under ``path``: (file_name, line_no, line), line numbers from 1.

    Lines end at LF only (a CR before it stays on the line); a trailing LF
    does not start an extra line. Files are read in ordinary splits, so a
    large file is spread over many tasks: each row is tagged with its split
    start and its position inside the split, and a line's number is its
    position plus the line counts of the file's earlier splits, taken from a
    one-row-per-split summary (no file is gathered into one task).
    ``encoding`` is one that Spark's ``decode`` knows; a byte-order mark tells
    the byte order of UTF-16 and UTF-32 and stays on the line.
    """
    if encoding.upper() in WIDE_ENCODINGS:
        return _wide_lines(spark, path, encoding.upper())
    scanned = _scan_pieces(spark, path)
    splits = scanned.groupBy("file_name", "split_start").agg(
        F.count(F.lit(1)).alias("split_lines"), F.min("pos").alias("first_pos")
    )
    offsets = splits.select(
        "file_name", "split_start", "first_pos", _before_split("split_lines").alias("lines_before")
    )
    numbered = scanned.join(offsets, ["file_name", "split_start"])
    line = F.col("line") if encoding.upper() == "UTF-8" else F.decode(F.col("line").cast("binary"), encoding)
    return numbered.select(
        "file_name",
        (F.col("lines_before") + F.col("pos") - F.col("first_pos") + 1).cast("bigint").alias("line_no"),
        line.alias("line"),
    )


def _scan_pieces(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """What lies between the bytes 0x0A of every file, with its split and its place in it."""
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    return reader.text(path if isinstance(path, str) else list(path)).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("line"),
    )


def _before_split(column: str, *order: str) -> Column:
    """Sum of ``column`` over the file's earlier splits, or over what else ``order`` tells apart."""
    earlier = Window.partitionBy("file_name").orderBy(*(order or ["split_start"])).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(column).over(earlier), F.lit(0))


def _wide_lines(spark: SparkSession, path: str | Sequence[str], encoding: str) -> DataFrame:
    """``read_text_lines`` where a character takes several bytes and 0x0A may be just a part of one.

    The scan parts files at every byte 0x0A. Whether one is a line break follows from
    its place in the file, which the sizes of earlier splits tell, and from its neighbours.
    Pieces of a line that were parted by mistake are put together again. A split is worked on
    in stretches of bounded length, so no task needs to hold a whole one.
    """
    width = WIDE_ENCODINGS[encoding]
    zeros = F.lit(bytes(width - 1))
    pieces = _scan_pieces(spark, path).withColumn("data", F.col("line").cast("binary")).drop("line")
    # Positions count the rows of a task, so equal upper bits mean neighbouring rows.
    pieces = pieces.withColumn("stretch", F.shiftright("pos", STRETCH_BITS))
    order = ["split_start", "stretch"]
    stretch = ["file_name", *order]
    size = F.octet_length("data") + 1
    stretches = pieces.groupBy(*stretch).agg(
        F.sum(size).alias("bytes"),
        F.min_by(F.substring("data", 1, width), "pos").alias("head"),
        F.max_by(F.substring("data", 1 - width, width - 1), "pos").alias("tail"),
    )
    in_file = Window.partitionBy("file_name").orderBy(*order)
    first_bytes = F.first("head").over(in_file)
    marks = {2: b"\xff\xfe", 4: b"\xff\xfe\x00\x00"}
    little = F.lit(encoding.endswith("LE")) if encoding[-2:] in ("LE", "BE") else first_bytes == F.lit(marks[width])
    stretches = stretches.select(
        *stretch, _before_split("bytes", *order).alias("bytes_before"), F.lag("tail").over(in_file).alias("tail_before"), little.alias("little")
    )
    in_stretch = Window.partitionBy(*stretch).orderBy("pos")
    begin = F.col("bytes_before") + F.coalesce(F.sum(size).over(in_stretch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = pieces.join(stretches, stretch).withColumn("begin", begin)
    before = F.coalesce(F.lag(F.substring("data", 1 - width, width - 1)).over(in_stretch), "tail_before")
    after_break = F.when(
        F.col("little"), (F.col("begin") % width == 1) & (F.substring("data", 1, width - 1) == zeros)
    ).otherwise((F.col("begin") % width == 0) & (before == zeros))
    placed = placed.withColumn("starts", (F.col("begin") == 0) | F.coalesce(after_break, F.lit(False)))
    # What follows the last line break of a little-endian file is just the rest of that line break.
    rest = F.col("little") & F.col("starts") & (F.col("data") == zeros) & (F.col("begin") + width - 1 == F.col("file_size"))
    n = F.sum(F.col("starts").cast("int")).over(in_stretch.rowsBetween(Window.unboundedPreceding, 0))
    alone = F.col("starts") & F.coalesce(F.lead("starts").over(in_stretch), F.lit(False))
    placed = stored(
        placed.withColumn("alone", alone).withColumn("n", n).where(~rest).select(*stretch, "pos", "little", "n", "alone", "data"), "text-pieces"
    )
    counts = placed.groupBy(*stretch).agg(F.max("n").alias("lines"))
    counts = counts.select(*stretch, _before_split("lines", *order).alias("lines_before"))
    numbered = placed.join(counts, stretch).withColumn("line_no", (F.col("lines_before") + F.col("n")).cast("bigint"))
    parted = numbered.where(~F.col("alone")).groupBy("file_name", "line_no", "little")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("pos", "data"))), lambda p: p["data"])
    together = F.aggregate(F.slice(parts, 2, 1 << 30), F.get(parts, F.lit(0)), lambda line, part: F.concat(line, F.lit(b"\n"), part))
    whole = numbered.where("alone").select("file_name", "line_no", "little", "data").unionByName(parted.agg(together.alias("data")))
    # A line break's other bytes stand before the next line or behind its own.
    surplus = F.octet_length("data") % width
    little_text = F.expr(f"substring(data, octet_length(data) % {width} + 1)")
    big_text = F.substring("data", F.lit(1), F.octet_length("data") - surplus)
    kind = encoding[:6]
    if width == 2:
        line = F.when(F.col("little"), F.decode(little_text, "UTF-16LE")).otherwise(F.decode(big_text, "UTF-16BE"))
    else:
        mark = F.lit(marks[4])
        line = F.when(F.col("little"), F.decode(F.concat(mark, little_text), kind)).otherwise(F.decode(big_text, kind))
    return whole.select("file_name", "line_no", line.alias("line"))


def safe_header(names: Sequence[str | None]) -> list[str]:
    """Column names from header fields as Spark's CSV reader makes them.

    An empty name becomes ``_c<position>``; a name that occurs more than once
    (ignoring case) gets its 0-based position appended.
    """
    lowered = [(n or "").lower() for n in names]
    out = []
    for i, name in enumerate(names):
        if not name:
            out.append(f"_c{i}")
        elif lowered.count(name.lower()) > 1:
            out.append(f"{name}{i}")
        else:
            out.append(name)
    return out


def read_csv_split(
    spark: SparkSession,
    source_path: str,
    files: Sequence[str] | None = None,
    check_headers: bool = True,
    sep: str = ",",
    quote: str = '"',
    encoding: str = "UTF-8",
    most_lines: int = 100,
    chunk_lines: int | None = None,
) -> DataFrame:
    """``read_csv`` for large files: every file is read in ordinary splits, quoted line breaks kept.

    Spark's own multi-line CSV mode reads each file in one task. Here lines
    are read in parallel splits and grouped into records by ``scan_records``, so
    one huge file is spread over the cluster, whatever its delimiter, quote character and
    encoding. Columns are named by line 1 of a file, read by a
    one-row job; with ``check_headers`` a file whose first record differs
    from it fails the read. Values are text, empty fields NULL, missing
    trailing fields NULL, surplus fields dropped, and one CR before each
    line break is dropped (as Spark's reader does). A line at which no record of at most
    ``most_lines`` lines starts becomes a row of its parts between delimiters, quotes included.
    """
    paths: str | list[str]
    paths = [posixpath.join(source_path, f) for f in files] if files else source_path
    lines = read_text_lines(spark, paths, encoding)
    line = F.regexp_replace("line", "^" + BOM, "")
    lines = lines.withColumn("line", F.when(F.col("line_no") == 1, line).otherwise(F.col("line")))
    options = {} if chunk_lines is None else {"chunk_lines": chunk_lines}
    records = scan_records(lines, ["file_name"], sep, quote, most_lines, **options)
    first = records.where("line_no = 1").select("fields").limit(1).collect()
    if not first:
        raise ValueError(f"no header line in any file under {source_path}")
    header = list(first[0].fields)
    is_header = F.col("line_no") == 1
    if check_headers:
        expected = F.array(*[F.lit(h) for h in header])
        keep = F.when(
            is_header & (F.col("fields") != expected),
            F.raise_error(F.concat(F.lit("CSV header differs from the first file's in "), F.col("file_name"))),
        ).otherwise(~is_header)
    else:
        keep = ~is_header
    data = records.filter(keep)
    return data.select(
        *[
            F.nullif(F.try_element_at("fields", F.lit(i + 1)), F.lit("")).alias(name)
            for i, name in enumerate(safe_header(header))
        ]
    )
