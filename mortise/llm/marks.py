"""Join per-document annotations back to documents, avoiding a document shuffle where possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, octet_length

from mortise.operators.joins import lookup
from mortise.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

_ROW_OVERHEAD_BYTES = 24


def join_annotations(
    df: DataFrame, annotations: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to ``annotations``, a table of numbers and strings with few rows per key.

    The annotations are materialized first, and broadcast if their estimated size is at most
    ``MAX_BROADCAST_BYTES``. Spark's own broadcast threshold is too conservative when the other side
    is a text corpus. Larger annotations fall back to a shuffle join with the same result.
    """
    annotations = materialize(annotations)
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(annotations.columns))
    for name, dtype in annotations.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(name), lit(0))
    if (annotations.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return df.join(broadcast(annotations), on, how)
    return lookup(df, annotations, on, how)


def drop_rows_by_id(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Drop rows whose id is in the single-column ``ids``, preserving columns and their order."""
    filtered_df = join_annotations(
        df, ids.toDF(id_column).distinct(), id_column, "left_anti"
    )
    return filtered_df.select(
        *("`" + name.replace("`", "``") + "`" for name in df.columns)
    )
