"""Travel groups: passengers linked by a shared ticket or cabin on the same voyage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berth.functions.keys import passenger_key
from berth.operators.components import component_sizes, connected_components, member_id
from berth.sources import tables


def travel_groups(staged: DataFrame) -> DataFrame:
    """One row per (normalised key, Voyage): its group (smallest key, numerically) and group size.

    Links are exact non-NULL tickets and non-empty cabin tokens (Cabin split
    at blanks) within a voyage. A passenger without links is a group of one.
    """
    rows = staged.select(
        passenger_key("PassengerId").alias("key"), "Voyage", "Ticket", "Cabin"
    ).filter(F.col("key").isNotNull() & F.col("Voyage").isNotNull())
    rows = rows.withColumn("member", member_id(F.col("key"), F.col("Voyage")))
    tickets = rows.filter(F.col("Ticket").isNotNull()).select(
        "member", member_id(F.lit("T"), F.col("Voyage"), F.col("Ticket")).alias("link")
    )
    cabins = (
        rows.filter(F.col("Cabin").isNotNull())
        .select("member", "Voyage", F.explode(F.split("Cabin", " ")).alias("token"))
        .filter(F.col("token") != F.lit(""))
        .select("member", member_id(F.lit("C"), F.col("Voyage"), F.col("token")).alias("link"))
    )
    members = rows.select("member", "key", "Voyage").distinct()
    # Components never span voyages (every link belongs to one), so (smallest key, voyage)
    # names a component; the key alone could name components of two voyages.
    labels = members.select(
        "member",
        F.struct(F.length("key").alias("len"), F.col("key").alias("key"), F.col("Voyage").alias("voyage")).alias(
            "label"
        ),
    )
    assigned = component_sizes(
        connected_components(tickets.unionByName(cabins), labels)
    )
    return members.join(assigned, "member").select(
        F.col("key").alias("PassengerId"),
        "Voyage",
        F.col("label.key").alias("group_id"),
        F.col("size").cast("bigint").alias("group_size"),
    )


def travel_group_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel groups over the whole staging table."""
    return travel_groups(tables.staged_rows(spark, tables_dir))
