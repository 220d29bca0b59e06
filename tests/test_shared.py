"""Loads that overlap, conflict or are stopped put every unit into the table exactly once."""

from __future__ import annotations

import pytest
from berth.plans.loads import typed_for_load
from berth.session import fresh_database
from berth.sinks.shared import SharedTable, create_shared_table, load_missing_units

SCHEMA = "u int, v string, p string"
# Made-up rows of six units; partition values hold blanks, quotes and line ends.
ROWS = [(u, f"{u}-{i}", p) for u in range(6) for i, p in enumerate(["1", " 2'\\", "3\r\n", None, ""])]


@pytest.fixture
def table(spark):
    name = f"{fresh_database(spark, 'shared')}.t"
    create_shared_table(spark, name, spark.createDataFrame([], SCHEMA).schema, "p")
    return name


def _load(spark, table, units, before=lambda: None):
    rows = spark.createDataFrame(ROWS, SCHEMA)

    def rows_of(new):
        before()
        return rows.join(new, "u", "left_semi")

    return load_missing_units(spark.createDataFrame([(u,) for u in units], "u int"), rows_of, table, ["u"])


def _found(spark, table):
    return sorted(((r.u, r.v, r.p) for r in spark.table(table).collect()), key=str)


def _expected(units):
    return sorted(((u, v, p or None) for u, v, p in ROWS if u in units), key=str)


def test_runs_that_meet(spark, table):
    others = iter([[0, 1], [2]])

    def meanwhile():
        if units := next(others, None):
            assert _load(spark, table, units) == len(units)
            assert _found(spark, table) == _expected([0, 1] if units == [0, 1] else [0, 1, 2])

    # Twice another run commits some of the same units first, so this one starts again with the rest.
    assert _load(spark, table, range(5), meanwhile) == 2
    assert _found(spark, table) == _expected(range(5))
    assert len(SharedTable(spark, table).log.entries()) == 3
    assert _load(spark, table, range(5)) == 0
    # Runs without a unit in common both keep what they have written.
    assert _load(spark, table, [5], lambda: None) == 1
    assert _found(spark, table) == _expected(range(6))


def test_runs_that_stop(spark, table, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        _load(spark, table, [0, 1], stop)
    with monkeypatch.context() as patch:  # the rows are written, but not committed
        patch.setattr("berth.sinks.commits.CommitLog.add", stop)
        with pytest.raises(RuntimeError):
            _load(spark, table, [0, 1])
    assert _found(spark, table) == []
    publish = SharedTable.publish
    with monkeypatch.context() as patch:  # committed, but not yet in the catalog
        patch.setattr(SharedTable, "publish", lambda self, entries: stop() if entries else publish(self, entries))
        with pytest.raises(RuntimeError):
            _load(spark, table, [0, 1])
    assert _found(spark, table) == []
    assert _load(spark, table, [0, 1, 2]) == 1
    assert _found(spark, table) == _expected([0, 1, 2])
