"""Column layouts of the passenger-manifest tables.

A manifest file carries a header naming the fourteen passenger fields below.
The raw staging table keeps every field as text, with lineage columns
(source file, physical line, landing time) around them. The typed warehouse
table renames the two family-count columns, casts three columns and stores
the ticket class last, because it is the partition column.
"""

from __future__ import annotations

# The header of a manifest file, in the order carriers write it.
CANONICAL_HEADER = [
    "PassengerId",
    "Voyage",
    "Departure",
    "Survived",
    "Pclass",
    "Name",
    "Sex",
    "Age",
    "Siblings/Spouses Aboard",
    "Parents/Children Aboard",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
]


def staging_name(header_name: str) -> str:
    """Column name of a header field in the staging table ('/' and blanks become '_')."""
    return header_name.replace("/", "_").replace(" ", "_")


# Staging-table names of the header fields, in header order.
PASSENGER_FIELDS = [staging_name(h) for h in CANONICAL_HEADER]

# The raw staging table: lineage, the fourteen text fields, landing time.
RAW_COLUMNS = ["source_file", "line_no", *PASSENGER_FIELDS, "landed_at"]

# Renames the typed load applies to staging names.
TYPED_RENAMES = {
    "Siblings_Spouses_Aboard": "SibSp",
    "Parents_Children_Aboard": "Parch",
}

# Columns the typed load converts, with the conversion each gets.
TYPED_CASTS = {"Survived": "int", "Age": "double", "Fare": "double"}

PARTITION_COLUMN = "Pclass"

# Typed staged rows as written by the partitioned load: Pclass moves last.
TYPED_COLUMNS = [
    "source_file",
    "line_no",
    "PassengerId",
    "Voyage",
    "Departure",
    "Survived",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
    "landed_at",
    "Pclass",
]

# The warehouse table of earlier loads.
WAREHOUSE_COLUMNS = [
    "PassengerId",
    "Voyage",
    "Departure",
    "Survived",
    "Name",
    "Sex",
    "Age",
    "SibSp",
    "Parch",
    "Ticket",
    "Fare",
    "Cabin",
    "Embarked",
    "loaded_at",
    "Pclass",
]

# Image columns of a booking-system change (the warehouse row without lineage).
CHANGE_IMAGE_COLUMNS = [c for c in WAREHOUSE_COLUMNS if c not in ("PassengerId", "loaded_at")]

# Identity of a staged row: rows equal in these three are copies of each other.
ROW_IDENTITY = ["source_file", "line_no", "landed_at"]

# Ticket classes a clean manifest uses.
EXPECTED_CLASSES = ["1", "2", "3"]
