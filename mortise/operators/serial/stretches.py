"""Sequential evaluation of conflicting steps, so that outcomes propagate within one iteration.

If steps were evaluated only against the current estimate, a chain of key changes, or of deletes
and inserts, would resolve one step per iteration. Instead, steps that share cells are grouped into
a connected component (``lane``), each component is split into segments of bounded length
(``stretch``), and each segment is evaluated in order: when an outcome is revised, later steps in
the segment see the new one. A correct estimate causes no revisions, so the grouping affects only
convergence speed, never results.
"""

from collections.abc import Iterator
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from mortise.operators.components import connected_components
from mortise.operators.joins import lookup
from mortise.operators.ordering import running_sum

STEPS_PER_SEGMENT = 100_000

_SCAN_COLUMNS = (
    "at",
    "op",
    "slot",
    "takes",
    "vetoed",
    "expires",
    "row",
    "applied",
    "seen",
)
_SCAN_RESULT_SCHEMA = "found string, meant string, taken boolean"


def assign_segments(estimate: DataFrame, segment_size: int) -> DataFrame:
    """Add the segment id ``stretch``, based on the cells each step uses in the initial estimate."""
    linked_cells_expr = "explode(array_compact(array_append(tokens, new_slot)))"
    components = connected_components(
        estimate.selectExpr("slot", linked_cells_expr).dropna()
    )
    with_component = lookup(estimate, components.toDF("slot", "lane"), "slot", "left")
    with_component = with_component.withColumn("lane", coalesce("lane", "slot"))
    numbered = running_sum(with_component, "stretch", lit(1), ["lane"], ["at"])
    segment_id = expr(f"xxhash64(lane, stretch div {segment_size:d})")
    return numbered.withColumn("stretch", segment_id).drop("lane")


def judge_in_stretches(steps: DataFrame) -> DataFrame:
    """Evaluate each segment's steps in order, adding ``found``, ``meant`` and ``taken``.

    ``found`` is the row the step matched, and ``taken`` is true if another row holds a cell in
    ``takes``. ``meant`` is the matched row, falling back to the row of a vetoed insert that the
    step would otherwise have matched. A ``vetoed`` step fails regardless of what it matches.
    """

    # A local class is pickled by value, so executors do not need this package installed.
    class SegmentState:
        def __init__(self, segment_id: int | None):
            self.name, self.overturned = segment_id, set()
            self.holders = {}
            self.ends = {}
            self.kept_out = {}

        def holder(self, cell: str | None, at: int) -> str | None:
            _, row = self.holders.get(cell, (None, None))
            return row if self.ends.get(row, inf) > at else None

        def judge(
            self, at, op, slot, takes, vetoed, expires, row, applied, seen
        ) -> tuple:
            for write in seen or ():
                last_write_at, _ = self.holders.get(write["cell"], (-inf, None))
                if (
                    write["since"] >= last_write_at
                    and write["since"] not in self.overturned
                ):
                    self.holders[write["cell"]] = write["since"], write["row"]
            matched_row = row if op == "INSERT" else self.holder(slot, at)
            has_conflict = any(
                self.holder(cell, at) not in (None, matched_row) for cell in takes
            )
            affected_row = None if has_conflict or vetoed else matched_row
            if affected_row != (row if applied else None):
                self.overturned.add(at)
            if affected_row:
                if op == "REKEY":
                    self.holders[slot] = at, None
                elif op != "UPDATE":
                    self.ends[matched_row] = at if op == "DELETE" else expires or inf
                self.holders.update(dict.fromkeys(takes, (at, matched_row)))
            elif op == "INSERT" and not has_conflict:
                self.kept_out[slot] = matched_row
            return matched_row, matched_row or self.kept_out.get(slot), has_conflict

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = SegmentState(None)
        for batch in batches:
            results = []
            for segment_id, *step in zip(
                *(batch[column].to_pylist() for column in ("stretch", *_SCAN_COLUMNS))
            ):
                state = state if state.name == segment_id else SegmentState(segment_id)
                results.append(state.judge(*step))
            result_arrays = map(
                pa.array, zip(*results), (pa.string(), pa.string(), pa.bool_())
            )
            yield pa.record_batch([*batch.columns, *result_arrays], schema.names)

    schema = StructType([*steps.schema, *StructType.fromDDL(_SCAN_RESULT_SCHEMA)])
    return (
        steps.repartition("stretch")
        .sortWithinPartitions("stretch", "at")
        .mapInArrow(scan_partition, schema)
    )
