"""Read departments and instructors from INSERT requests that supply their own id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mortise.operators.ordering import top_k_per_group
from mortise.plans.writing import screen_inserts
from mortise.schemas.campus import (
    DEPARTMENTS,
    INSTRUCTORS,
    NEW_DEPARTMENT,
    NEW_INSTRUCTOR,
)
from mortise.schemas.tables import Table
from mortise.sources.source import Source

STAFF_PAYLOADS = {DEPARTMENTS: NEW_DEPARTMENT, INSTRUCTORS: NEW_INSTRUCTOR}


def validate_staff_inserts(source: Source, table: Table) -> DataFrame:
    """Return the validation result and ``id`` of each INSERT request for the table."""
    requests = source.requests(table.name, "INSERT")
    validated = screen_inserts(requests, table, STAFF_PAYLOADS[table])
    return validated.withColumn("id", col("row_id")).drop("sent")


def read_staff(source: Source, table: Table) -> DataFrame:
    """Build the table from the earliest request for each id, ignoring validation results.

    Values that cannot be cast to their column's type are null.
    """
    inserts = (
        validate_staff_inserts(source, table)
        .filter("id IS NOT NULL")
        .select("request_id", *table.names)
    )
    return top_k_per_group(inserts, 1, ["id"], ["request_id"]).select(*table.names)
