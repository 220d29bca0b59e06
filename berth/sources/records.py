"""Records of delimited files in any dialect, also where a quote is never closed.

After the first line, a record is the shortest run of at most ``most_lines`` lines
whose fields are either free of quote characters or enclosed in them, with inner ones
doubled. Where no such run starts, that line alone is damaged, and reading goes on
with the next one. So a quote that is never closed costs one record, not the rest
of the file, and no record outgrows its bound.

Where a record starts depends on all lines before it. Files are cut into chunks that
tasks read independently: each chunk tells, for every line at which an earlier
record may have left off in it, which records follow and where the last of them ends
in the next chunk. Nearly all these readings flow together within a few lines, so
a chunk's records are parsed once, with the few that only some readings have
beside them. One row per chunk then decides which reading holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berth.session import stored

CHUNK_LINES = 8192
RECORD = "line_no long, record_no long, damaged boolean, text string, fields array<string>"
#: Columns that a chunk's readings and their places of entry are described by.
SCANNED = {
    "entry": pa.int32(), "line_no": pa.int64(), "record_no": pa.int64(), "damaged": pa.bool_(), "text": pa.string(), "fields": pa.list_(pa.string()),
    "meets": pa.list_(pa.int32()), "shifts": pa.list_(pa.int32()), "totals": pa.list_(pa.int32()), "leaves": pa.list_(pa.int32()),
}
ENTERED = {"came_in": pa.int32(), "since": pa.int32(), "before": pa.int64(), "before_main": pa.int64()}


class Dialect:
    """Patterns for one delimiter and quote character."""

    def __init__(self, sep: str, quote: str) -> None:
        if len(sep) != 1 or len(quote) != 1 or sep == quote:
            raise ValueError("delimiter and quote have to be two different characters")
        s, q = re.escape(sep), re.escape(quote)
        field = f"(?:{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q}|[^{q}{s}\n]*+)"
        self.sep, self.quote = sep, quote
        self.record = re.compile(f"{field}(?:{s}{field})*+(?=\n|\\Z)")
        self._field = re.compile(f"({field}){s}")

    def fields(self, record: str) -> list[str]:
        """Fields of a whole record, quotes undone."""
        if self.quote not in record:
            return record.split(self.sep)
        q = self.quote
        return [f[1:-1].replace(q + q, q) if f[:1] == q else f for f in self._field.findall(record + self.sep)]


class _Chunk:
    """Lines of a chunk and, behind them, those that its last record may reach into."""

    def __init__(self, raw: list[str], own: int, dialect: Dialect, most_lines: int) -> None:
        self.raw, self.own, self.dialect, self.most_lines = raw, own, dialect, most_lines
        self.lines = [line.removesuffix("\r") for line in raw]
        self.text = "\n".join(self.lines)
        self.begin = [0]
        for line in self.lines:
            self.begin.append(self.begin[-1] + len(line) + 1)

    def records(self, at: int) -> Iterator[tuple[int, int, str | None]]:
        """(first line, line after it, text or None if damaged) of what is read from line ``at`` on."""
        plain = self.dialect.quote
        while at < self.own:
            line = self.lines[at]
            if plain not in line:
                yield at, at + 1, line
                at += 1
                continue
            found = self.dialect.record.match(self.text, self.begin[at])
            text = found and found[0]
            n = text.count("\n") + 1 if found else 1
            if n > self.most_lines:
                text, n = None, 1
            yield at, at + n, text
            at += n


def _read_chunk(lines: list[str], own: int, is_first: bool, dialect: Dialect, most_lines: int) -> tuple[list[tuple], tuple]:
    """All readings of a chunk.

    Returns rows (entry, line of the chunk, number, damaged, text, fields), where
    ``entry`` is null for the main reading, and for each place of entry: from which line on
    the main reading holds, how its numbers shift, how many records there are, and at
    which line of the next chunk the last one ends.
    """
    part = _Chunk(lines, own, dialect, most_lines)
    found: list[tuple] = []
    main: dict[int, int] = {}  # where the main reading stops by, and how many records it has found before

    def read(at: int, entry: int | None) -> tuple[int, int]:
        """Follow one reading until it meets the main one: where that is, and how many records it has found."""
        n = 0
        for begin, end, text in part.records(at):
            if begin in main:
                return begin, n
            if entry is None:
                main[begin] = n
            if text != "":
                n += 1
                line = part.raw[begin]
                what = (True, line, line.split(dialect.sep)) if text is None else (False, text, dialect.fields(text))
                found.append((entry, begin, n, *what))
            at = end
        return at, n

    if is_first:  # the header is line 1, whatever it holds
        header = part.lines[0]
        whole = dialect.record.fullmatch(header) is not None
        found.append((None, 0, 0, not whole, header, dialect.fields(header) if whole else header.split(dialect.sep)))
    last, total = read(int(is_first), None)
    meets, shifts, totals, leaves = [0], [0], [total], [max(0, last - own)]
    for entry in range(1, 1 if is_first else most_lines):
        met, n = read(entry, entry)
        joins = met in main
        meets.append(met)
        shifts.append(n - main[met] if joins else 0)
        totals.append(n + total - main[met] if joins else n)
        leaves.append(leaves[0] if joins else max(0, met - own))
    return found, (meets, shifts, totals, leaves)


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Sorted rows with the bounds of their groups, each group whole."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not len(table):
            continue
        new = np.zeros(len(table), bool)
        for name in keys:
            column = table[name]
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
        bounds = [0, *np.flatnonzero(new).tolist()]
        if bounds[-1]:
            yield table[: bounds[-1]], bounds
        rest = table[bounds[-1] :]
    if rest is not None and len(rest):
        yield rest, [0, len(rest)]


def scan_records(
    lines: DataFrame,
    keys: Sequence[str] = ("file_name", "landed_at"),
    sep: str = ",",
    quote: str = '"',
    most_lines: int = 100,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """(keys, line_no, record_no, damaged, text, fields) of every record, the header (line 1) included.

    ``lines`` holds (keys, line_no, line) with all lines of each file, numbered
    from 1; keys are not null. ``line_no`` is a record's first line, and ``record_no`` numbers a file's
    records, 0 for the header. A record's ``text`` spans all its lines; a CR before a line break is
    dropped. A damaged line is kept as it is, and its ``fields`` are its parts between delimiters. Blank lines
    between records are skipped. The records are stored in the shared folder.
    """
    keys, dialect = list(keys), Dialect(sep, quote)
    group = [*keys, "chunk"]
    chunk_lines = max(chunk_lines, most_lines)
    offset = (F.col("line_no") - 1) % chunk_lines
    chunk = F.floor((F.col("line_no") - 1) / chunk_lines)
    # The first lines of a chunk are also read behind the chunk before it.
    chunks = F.explode(F.when((offset < most_lines - 1) & (chunk > 0), F.array(chunk, chunk - 1)).otherwise(F.array(chunk)))
    dealt = lines.select(*keys, chunks.alias("chunk"), "line_no", "line")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _groups(batches, group):
            numbers, texts = table["line_no"].to_numpy(), table["line"].to_pylist()
            rows, origin = [], []
            for begin, end in zip(bounds, [*bounds[1:], len(table)], strict=True):
                if begin == end:
                    continue
                number = table["chunk"][begin].as_py()
                first = number * chunk_lines + 1
                own = int(np.searchsorted(numbers[begin:end], first + chunk_lines))
                found, summary = _read_chunk(texts[begin:end], own, number == 0, dialect, most_lines)
                rows += [(entry, first + at, *what, None, None, None, None) for entry, at, *what in found]
                rows.append((None,) * 6 + summary)
                origin += [begin] * (len(found) + 1)
            columns = [table[name].combine_chunks().take(pa.array(origin)) for name in group]
            columns += [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), SCANNED.values(), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [*group, *SCANNED])

    names = [f"`{k}` {lines.schema[k].dataType.simpleString()}" for k in keys] + ["chunk long"]
    schema = ", ".join([*names, "entry int", RECORD, *(f"{name} array<int>" for name in ("meets", "shifts", "totals", "leaves"))])
    scanned = stored(dealt.repartition(*group).sortWithinPartitions(*group, "line_no").mapInArrow(scan, schema), "scanned-chunks")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, entry, before = None, 0, 0
        for batch in batches:
            rows = []
            for *key, meets, shifts, totals, leaves in zip(*(c.to_pylist() for c in batch.columns[: len(keys)] + batch.columns[len(group) :]), strict=True):
                if key != file:
                    file, entry, before = key, 0, 0
                rows.append((entry, meets[entry], before, before + shifts[entry]))
                before += totals[entry]
                entry = leaves[entry]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), ENTERED.values(), strict=True)] if rows else [pa.array([], kind) for kind in ENTERED.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(group)], *columns], [*group, *ENTERED])

    summaries = scanned.where("leaves IS NOT NULL").select(*group, "meets", "shifts", "totals", "leaves")
    placed = ", ".join([*names, "came_in int, since int, before long, before_main long"])
    entered = summaries.repartition(*keys).sortWithinPartitions(*group).mapInArrow(enter, placed)
    line = F.col("line_no") - 1 - F.col("chunk") * chunk_lines
    is_main = F.col("entry").isNull()
    holds = F.when(is_main, line >= F.col("since")).otherwise(F.col("entry") == F.col("came_in"))
    number = F.when(F.col("line_no") == 1, 0).otherwise(F.col("record_no") + F.when(is_main, F.col("before_main")).otherwise(F.col("before")))
    records = scanned.where("line_no IS NOT NULL").join(entered, group).where(holds)
    return records.select(*keys, "line_no", number.cast("long").alias("record_no"), "damaged", "text", "fields")
