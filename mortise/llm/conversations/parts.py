"""Split conversations into ordered parts of bounded size and flag faulty turns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    least,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from mortise.operators.joins import lookup
from mortise.operators.ordering import running_sum
from mortise.sources.scratch import materialize

FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# A fixed overhead per turn also bounds the number of turns in a part.
_TURN_OVERHEAD_BYTES = 1024
_TURN_SIZE_SQL = (
    f"bigint(octet_length(text)) + octet_length(role) + {_TURN_OVERHEAD_BYTES}"
)
# Sort keys are sampled, so sort by a prefix and a digest instead of the full text.
_SORT_COLUMNS = ["turn", "role", "opening", "digest"]
_PREFIX_LENGTH = 256
_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"


def _with_sort_keys(turns: DataFrame) -> DataFrame:
    digest_sql = "sha2(concat(length(role), ':', role, text), 256) AS digest"
    return turns.selectExpr("*", f"left(text, {_PREFIX_LENGTH}) AS opening", digest_sql)


def _assign_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part``, ``last_part`` and ``echo``, which flags duplicates of earlier parts' turns."""
    # Break ties by input partition so that any number of identical rows can be distributed.
    keyed = _with_sort_keys(turns).withColumn("origin", spark_partition_id())
    capped_size = least(expr(_TURN_SIZE_SQL), lit(part_bytes))
    assigned = running_sum(
        keyed, "filled", capped_size, ["id"], [*_SORT_COLUMNS, "origin"]
    )
    assigned = materialize(
        assigned.withColumn("part", expr(f"(filled - 1) div {part_bytes:d}"))
    )
    last_parts = assigned.groupBy("id").agg(F.max("part").alias("last_part"))
    duplicates = (
        assigned.groupBy("id", "digest")
        .agg(F.min("part").alias("first_seen"), F.max("part").alias("last_seen"))
        .filter("first_seen < last_seen")
    )
    joined = lookup(
        lookup(assigned, last_parts, "id"), duplicates, ["id", "digest"], "left"
    )
    is_duplicate_sql = "coalesce(part > first_seen, false) AS echo"
    return joined.selectExpr(
        "id", *_SORT_COLUMNS, "text", "part", "last_part", is_duplicate_sql
    )


def split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Group ``(id, turn, role, text)`` into ``(id, part, is_last, turns)``. Text must not be null.

    ``turns`` is a sorted array of ``(turn, role, text, fault)`` of at most ``part_bytes``,
    excluding its first text. A conversation within that limit forms one part and is shuffled once.
    """
    sizes = turns.groupBy("id").agg(expr(f"sum({_TURN_SIZE_SQL}) AS size"))
    oversized_ids = materialize(sizes.filter(col("size") > part_bytes).select("id"))
    assigned = _with_sort_keys(
        lookup(turns, oversized_ids, "id", "left_anti")
    ).selectExpr("*", "0L AS part", "0L AS last_part", "false AS echo")
    if not oversized_ids.isEmpty():
        assigned = assigned.unionByName(
            _assign_parts(lookup(turns, oversized_ids, "id", "left_semi"), part_bytes)
        )

    last_char = expr(f"right(trim(TRAILING {_WHITESPACE_SQL} FROM text), 1)").alias(
        "ending"
    )
    sorted_turns = sort_array(
        collect_list(struct(*_SORT_COLUMNS, "text", "echo", last_char))
    )
    fault_sql = f"""CASE
        WHEN t.ending = '' THEN '{BLANK}'
        WHEN t.echo OR array_position(digests, t.digest) <= i THEN '{DUPLICATE}'
        WHEN t.ending NOT IN ('.', '!', '?') THEN '{TRUNCATED}'
    END"""
    return (
        assigned.groupBy("id", "part", expr("part = last_part AS is_last"))
        .agg(sorted_turns.alias("turns"))
        .selectExpr("*", "explode(array(turns.digest)) AS digests")
        .selectExpr(
            "id",
            "part",
            "is_last",
            f"transform(turns, (t, i) -> (t.turn, t.role, t.text, {fault_sql} AS fault)) AS turns",
        )
    )
