"""Landings that are stopped, repeated or started twice, and paths on every kind of storage."""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from berth.sinks.commits import CommitLog

from berth.sources.csv import _filesystem, copying_tasks, file_size
from berth.sources.landing import copy_into, land, landed_files


def test_only_one_writer_gets_a_number(spark, tmp_path):
    logs = [CommitLog(spark, str(tmp_path / "a log")) for _ in range(8)]
    assert logs[0].entries() == {}
    with ThreadPoolExecutor(8) as pool:
        for number in range(1, 6):
            won = list(pool.map(lambda i: logs[i].add(number, {"by": i, "text": "é\n"}), range(8)))
            assert sum(won) == 1 and logs[0].entries(number - 1) == {number: {"by": won.index(True), "text": "é\n"}}
    assert [*logs[3].entries()] == [1, 2, 3, 4, 5]
    assert sorted(p.suffix for p in (tmp_path / "a log").iterdir()) == [".json"] * 5


def test_object_stores_refuse_existing_entries(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.scheme = "s3a"  # writes as to a store without renaming; the files are local here
    assert log.add(1, {"by": 1}) and not log.add(1, {"by": 2})
    assert log.entries() == {1: {"by": 1}}
    taken = log._path(f"{1:012}.json")
    assert not log._create_once(taken, bytearray(b"{}"))


@pytest.mark.parametrize(
    ("uri", "kind", "path"),
    [
        ("s3a://bucket/a%20b/x.csv", "s3", "bucket/a%20b/x.csv"),
        ("s3://bucket", "s3", "bucket/"),
        ("abfss://box@account.dfs.core.windows.net/a/b", "abfs", "box/a/b"),
        ("gs://bucket/a", "gcs", "bucket/a"),
        ("file:///tmp/a%2Fb", "local", "/tmp/a%2Fb"),
        ("file:/tmp/x", "local", "/tmp/x"),
        ("/tmp/x y", "local", "/tmp/x y"),
    ],
)
def test_paths_of_every_storage_resolve(uri, kind, path):
    # Made-up keys; nothing is connected to.
    settings = {"fs.s3a.access.key": "k", "fs.s3a.secret.key": "s", "fs.s3a.endpoint.region": "eu-west-1", "fs.azure.account.key.account.dfs.core.windows.net": "a2V5"}
    files, found = _filesystem(uri, settings)
    assert (files.type_name, found) == (kind, path)


def test_many_small_files_need_few_tasks(spark):
    at_least = spark.sparkContext.defaultParallelism
    assert copying_tasks(spark.range(3)) == at_least
    assert copying_tasks(spark.range(100_000)) == max(at_least, 100)


def _sources(spark, folder, contents):
    rows = []
    for i, (name, version, content) in enumerate(contents):
        (folder / f"{version}-{i}").write_bytes(content)
        rows.append((name, version, str(folder / f"{version}-{i}")))
    return spark.createDataFrame(rows, "name string, version int, source string")


def _found(spark, area):
    files = landed_files(spark, area)
    return {} if files is None else {r.name: open(r.path.removeprefix("file://"), "rb").read() for r in files.collect()}


def test_a_landing_is_seen_whole_or_not_at_all(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    area = str(tmp_path / "area")
    first = _sources(spark, tmp_path / "in", [("a/x.csv", 1, b"old\r\n"), ("b é.csv", 1, b"\x00\xff"), ("a/x.csv", 2, b"newer"), ("empty", 1, b"")])
    assert _found(spark, area) == {}
    assert land(first, area, "2025-01")
    before = {"a/x.csv": b"newer", "b é.csv": b"\x00\xff", "empty": b""}
    assert _found(spark, area) == before
    second = _sources(spark, tmp_path / "in", [("a/x.csv", 3, b"newest"), ("c.csv", 3, b"c"), ("b é.csv", 0, b"late, but older")])
    copy_into(second.where("name = 'a/x.csv'"), area, "2025-02").collect()  # stopped after this file
    half = tmp_path / "area" / "2025-02" / "c.csv"
    half.write_bytes(b"")  # and in the middle of this one
    assert _found(spark, area) == before
    assert land(second, area, "2025-02")
    after = {**before, "a/x.csv": b"newest", "c.csv": b"c"}
    assert _found(spark, area) == after
    assert not land(second, area, "2025-02") and not land(first, area, "2025-01")
    assert _found(spark, area) == after
    for r in landed_files(spark, area).collect():
        assert (r.size_bytes, r.sha256) == (len(after[r.name]), hashlib.sha256(after[r.name]).hexdigest())
    assert file_size(str(half), {}) == 1
    with pytest.raises(ValueError):
        copy_into(first, area, "../elsewhere")
