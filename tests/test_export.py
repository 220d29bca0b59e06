"""Exported and landed files: what is written is what is read, and a failed landing leaves no target."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from berth.plans.export import export_manifests
from berth.plans.refresh import RefreshSpec, transform
from berth.schema import CANONICAL_HEADER
from berth.session import new_scratch_path
from berth.sources import csv as source
from berth.sources import tables


def test_exported_values_survive(spark, sf0001):
    # Made-up values: everything that CSV could mistake.
    texts = ['a "quoted", b', "line\nfeed", "return\r", "both\r\nends", "  outer  blanks ", "\\", '"', ";", "Ærø", None, "NULL", "#x"]
    at = dt.datetime(2025, 1, 1)
    numbers = [0.1 + 0.2, float("inf"), float("-inf"), 1e300, 5e-324, None, -0.5, 1e7, 123456789.125, 3.0, 1 / 3, 2.0]
    rows = [(str(i), f"V{i % 3}" if i % 4 else None, "d", i, t, "f", x, "0", "1", t, x, t, t, at, "1") for i, (t, x) in enumerate(zip(texts, numbers, strict=True))]
    df = spark.createDataFrame(rows, tables.warehouse_rows(spark, sf0001).schema)
    folder = new_scratch_path(spark, "export")
    for _ in range(2):
        export_manifests(df, folder, tasks=4)
    back = transform(source.read_csv(spark, folder), RefreshSpec(source_path=folder, table=""))
    key = lambda r: int(r.PassengerId)
    assert sorted(map(tuple, back.collect()), key=lambda r: int(r[0])) == [tuple(r) for r in sorted(df.drop("loaded_at").collect(), key=key)]
    local = folder.removeprefix("file:")
    assert sorted(f for f in os.listdir(local) if "=" in f) == [*(f"voyage_folder=V{i}" for i in range(3)), "voyage_folder=__HIVE_DEFAULT_PARTITION__"]
    for top, _, names in os.walk(local):
        for name in (n for n in names if n.endswith(".csv")):
            first = open(os.path.join(top, name), "rb").readline()
            assert first.endswith(b"\r\n") and first.decode().strip().replace('"', "").split(",") == CANONICAL_HEADER


def test_landing_is_complete_or_absent(spark, tmp_path, monkeypatch):
    # The source folder's name occurs twice in its path.
    folder = tmp_path / "in" / "x" / "in"
    (folder / "deep").mkdir(parents=True)
    (folder / "a.csv").write_bytes(b"a\r\n1\r\n")
    (folder / "deep" / "b.csv").write_bytes(b"\xff")
    target = tmp_path / "landed"
    with monkeypatch.context() as broken:
        broken.setattr(source, "_copy_partition", lambda batches: 1 / 0)
        with pytest.raises(Exception):
            source.land_files(spark, str(folder), str(target))
    assert not target.exists()
    landed = {r.path: r.bytes for r in source.land_files(spark, str(folder), str(target)).collect()}
    assert landed == {f"file://{target}/a.csv": 6, f"file://{target}/deep/b.csv": 1}
    assert (target / "deep" / "b.csv").read_bytes() == b"\xff"
    with pytest.raises(FileExistsError):
        source.land_files(spark, str(folder), str(target))


def test_landing_copies_many_files_per_task(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    for i in range(1, 60):
        (folder / f"{i}.csv").write_bytes(b"a\n" * i)
    landed = source.land_files(spark, str(folder), str(tmp_path / "landed"))
    assert landed.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(r.bytes for r in landed.collect()) == [2 * i for i in range(1, 60)]
