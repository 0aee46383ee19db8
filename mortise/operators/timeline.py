"""As-of joins and overlap counts that avoid a pairwise join within each group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, struct, when

from mortise.operators.joins import union_all
from mortise.operators.ordering import running_min, running_sum


def join_next_event(
    probes: DataFrame, events: DataFrame, on: str, within: int
) -> DataFrame:
    """Forward as-of join each probe to its group's first event in ``[time, time + within]``.

    Both inputs have a unique ``id``, the join key ``on`` and an integer ``time``. The result has
    one row per probe: ``id``, ``event_id`` and ``wait`` (the time until the event), the last two
    null if nothing matches. Ties are broken by the lowest event id, and nulls never match.

    Probes and events are unioned into one timeline and scanned in descending time order, with a
    running minimum tracking the next event.
    """
    timeline = union_all(
        [
            probes.select("id", on, "time", lit(True).alias("is_probe")),
            events.dropna(subset=[on, "time"]).select(
                "id", on, "time", lit(False).alias("is_probe")
            ),
        ]
    )
    event = when(~col("is_probe"), struct("time", "id"))
    matched = running_min(
        timeline, "next", event, [on], [desc("time"), "is_probe", "id"]
    )
    wait = col("next.time") - col("time")
    within_tolerance = wait <= within
    return matched.filter("is_probe").select(
        "id",
        when(within_tolerance, col("next.id")).alias("event_id"),
        when(within_tolerance, wait).alias("wait"),
    )


def count_overlaps(events: DataFrame, on: str, length: int) -> DataFrame:
    """Add ``n_overlaps``: how many other events of the group start less than ``length`` away.

    ``events`` has a unique ``id``, the group column ``on`` and an integer ``time``. The result is
    the difference in a running count of starts between the two bounds of each event's window.
    At equal times, upper bounds sort before starts and lower bounds after them, which makes both
    bounds exclusive.
    """
    if length <= 0:
        raise ValueError("length must be positive")
    upper_mark, start_mark, lower_mark = 1, 0, -1
    sweep_points = events.select(
        "id",
        on,
        "time",
        explode(lit([upper_mark, start_mark, lower_mark])).alias("mark"),
    ).withColumn("read_at", col("time") + col("mark").cast("bigint") * length)
    is_start = (col("mark") == start_mark).cast("int")
    running_counts = running_sum(
        sweep_points, "starts", is_start, [on], ["read_at", desc("mark"), "id"]
    )
    return running_counts.groupBy("id", on, "time").agg(
        (F.sum(col("mark") * col("starts")) - 1).alias("n_overlaps")
    )
