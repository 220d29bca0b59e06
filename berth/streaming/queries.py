"""Streaming jobs run over the deployment's tables until all available input is processed.

Each job is started, run to the end of the available input, and started
again from its checkpoint to show that a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berth.schema import RAW_COLUMNS, TYPED_COLUMNS, WAREHOUSE_COLUMNS
from berth.session import fresh_database, new_scratch_path
from berth.sources import tables


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
