"""Sessions, table names and the shared folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from berth.session import get_session, quote_table, shared_dir


def test_session_keeps_settings(spark):
    assert get_session(extra={"spark.sql.session.timeZone": "UTC"}).conf.get("spark.sql.adaptive.enabled") == "true"


def test_names_of_one_to_three_parts():
    assert [quote_table(t) for t in ("t", "d.t", "c.`d`.t")] == ["`t`", "`d`.`t`", "`c`.`d`.`t`"]


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_cluster_needs_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(conf=SimpleNamespace(get=lambda *a: None), sparkContext=context))
