"""Fixed-point iteration over a change log, and helpers to apply its outcomes to the tables."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from mortise.operators.admission import DUPLICATE, INVALID, MISSING, ORPHAN
from mortise.operators.joins import lookup, union_all
from mortise.operators.referential import BLOCKED, Database
from mortise.operators.sequences import count_allocations, with_counter_values
from mortise.operators.serial import cells, timelines
from mortise.operators.serial.census import (
    list_referenced_cells,
    named_ids,
    build_initial_snapshot,
)
from mortise.operators.serial.stretches import (
    STEPS_PER_SEGMENT,
    judge_in_stretches,
    assign_segments,
)
from mortise.schemas.tables import OnDelete, Table
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize, scratch_scope
from mortise.sources.store import Store

log = logging.getLogger(__name__)

APPLIED = "applied"
VERDICTS = "verdicts"

# Given estimated outcomes, returns ``(at, objection)`` for the steps a custom constraint rejects.
Trigger = Callable[[DataFrame], DataFrame]

_PARENTS_SQL = (
    "transform(refs, ref -> get(filter(seen, write -> write.cell = ref.cell), 0).row)"
)
_ORPHANED_SQL = "exists(zip_with(refs, parents, (ref, row) -> ref.cell IS NOT NULL AND row IS NULL), x -> x)"
# Order of precedence: early rejections, then duplicate keys, then late rejections.
_EARLY_REJECTION_SQL = f"""CASE
    WHEN op = 'INSERT' AND slot IS NULL THEN '{INVALID}' WHEN {_ORPHANED_SQL} THEN '{ORPHAN}'
END"""
_LATE_REJECTION_SQL = (
    f"coalesce(flaw, IF(op = 'DELETE' AND restricted, '{BLOCKED}', NULL), objection)"
)
_OUTCOME_SQL = f"""coalesce(
    early, IF(found IS NULL, '{MISSING}', NULL), IF(taken, '{DUPLICATE}', NULL), late, '{APPLIED}'
)"""


class SerialReplay:
    """Replay a log of ``steps`` against the tables of ``db``, which must satisfy all constraints.

    Each step has a unique, positive time ``at``, a ``target`` table and an ``op``: INSERT, UPDATE,
    DELETE or REKEY. Its ``id`` identifies the row; an insert without one consumes an id from the
    table's counter whether or not it succeeds. A key change has a ``new_id`` and is only allowed on
    tables unaffected by cascades. An insert has ``refs`` and ``claims`` (see :mod:`.cells`) and a
    nullable ``flaw``, the outcome to report if no other check fails. Additional columns are passed
    through.
    """

    def __init__(
        self, steps: DataFrame, db: Database, stretch_steps: int = STEPS_PER_SEGMENT
    ):
        self.steps = steps
        self.db = db
        self.stretch_steps = stretch_steps
        self.named = list_referenced_cells(db, steps)
        self.named_ids = named_ids(self.named, db)
        max_ids = union_all(
            df.agg(lit(table.name), zeroifnull(F.max(table.key))).toDF("target", "id")
            for table, df in db.items()
        )
        initial_counters = create_map(
            *(lit(value) for row in max_ids.collect() for value in row)
        )
        self._start = initial_counters[col("target")]

    def settle(self, trigger: Trigger, checkpoint_store: Store) -> DataFrame:
        """Iterate until the outcome of every step has converged.

        Returns the steps with ``outcome``, id (``key``), ``row``, ``parents`` and ``n_children``.
        Each iteration is saved to ``checkpoint_store``, and a later call resumes from the latest.
        """
        tasks = {
            "census": self._census,
            "guess": partial(self._latest_guess, checkpoint_store),
        }
        snapshot, estimate = run_in_parallel(checkpoint_store.spark, tasks).values()
        while n_unconverged := estimate.filter("unsettled").count():
            log.info("%d verdicts are not settled yet", n_unconverged)
            with scratch_scope(checkpoint_store.spark):
                estimate = checkpoint_store.write(
                    VERDICTS, self._judge(estimate, snapshot, trigger)
                )
        return estimate

    def _census(self) -> DataFrame:
        return materialize(
            build_initial_snapshot(self.db, self.named, self.named_ids).hint(
                "rebalance"
            )
        )

    def _latest_guess(self, checkpoint_store: Store) -> DataFrame:
        """Load the checkpointed estimate, or build the initial one.

        The initial estimate assumes that only inserts succeed and every id refers to a stored row.
        """
        if checkpoint_store.has(VERDICTS):
            return checkpoint_store.read(VERDICTS)
        is_allocation = expr("op = 'INSERT' AND id IS NULL")
        new_row_id = when(col("op") == "INSERT", concat(lit("#"), "at"))
        estimate = count_allocations(
            self.steps, is_allocation, "target", "at"
        ).withColumns(
            {
                "outcome": expr(
                    f"IF(op = 'INSERT', coalesce(flaw, '{APPLIED}'), '{MISSING}')"
                ),
                "row": new_row_id.otherwise(cells.slot(col("target"), "id")),
                "meant": new_row_id,
                "parents": col("refs.cell"),
                "n_children": lit(0).cast("bigint"),
                "unsettled": lit(True),
            }
        )
        return materialize(
            assign_segments(self._with_cells(estimate), self.stretch_steps)
        )

    def _with_cells(self, estimate: DataFrame) -> DataFrame:
        """Allocate the ids implied by the estimate, and add each step's slots and tokens."""
        counter_follows = col("target").isin(
            [table.name for table in self.db if table.counter_follows]
        )
        explicit_id = when(
            counter_follows & col("applied"), expr("IF(op = 'INSERT', id, new_id)")
        )
        estimate = estimate.withColumn("applied", col("outcome") == APPLIED)
        with_counters = with_counter_values(
            estimate, "key", self._start, explicit_id, "target", "at"
        )
        with_keys = with_counters.withColumn(
            "key", expr("IF(op = 'INSERT', coalesce(id, key), id)")
        )
        cell_columns = {
            "slot": cells.slot(col("target"), "key"),
            "new_slot": cells.slot(col("target"), "new_id"),
            "tokens": cells.tokens("claims", col("parents")),
        }
        return materialize(with_keys.withColumns(cell_columns))

    def _informed(self, estimate: DataFrame, snapshot: DataFrame) -> DataFrame:
        estimate = self._with_cells(estimate.drop("n_children", "meant"))
        lifetimes = materialize(timelines.compute_row_lifetimes(snapshot, estimate))
        scans = (timelines.holders_seen, timelines.children_met)
        scan_results = run_in_parallel(
            estimate.sparkSession,
            {scan: partial(scan, lifetimes, estimate) for scan in scans},
        )
        expirations = lifetimes.filter("born > 0 AND expires IS NOT NULL").selectExpr(
            "born AS at", "expires"
        )
        for step_state in (*scan_results.values(), expirations):
            estimate = estimate.join(step_state, "at", "left")
        return estimate

    def _judge(
        self, estimate: DataFrame, snapshot: DataFrame, trigger: Trigger
    ) -> DataFrame:
        """Re-evaluate each step, assuming the estimated outcomes of earlier steps are correct."""
        tasks = {
            "keys": partial(self._informed, estimate, snapshot),
            "trigger": partial(trigger, estimate),
        }
        steps, trigger_rejections = run_in_parallel(
            estimate.sparkSession, tasks
        ).values()
        claimed_cells_sql = (
            "array_compact(array_append(tokens, IF(op = 'INSERT', slot, new_slot)))"
        )
        step_result = struct("outcome", "row", "parents")
        return (
            steps.join(trigger_rejections, "at", "left")
            .withColumns(
                {
                    "guessed": step_result,
                    "parents": expr(_PARENTS_SQL),
                    "takes": expr(claimed_cells_sql),
                }
            )
            .withColumns(
                {"early": expr(_EARLY_REJECTION_SQL), "late": expr(_LATE_REJECTION_SQL)}
            )
            .withColumn("vetoed", isnotnull(coalesce("early", "late")))
            .transform(judge_in_stretches)
            .withColumns({"outcome": expr(_OUTCOME_SQL), "row": col("found")})
            .withColumn("applied", col("outcome") == APPLIED)
            .withColumn("unsettled", ~step_result.eqNullSafe(col("guessed")))
            .select(*estimate.columns)
        )


def by_first_id(facts: DataFrame) -> DataFrame:
    """Filter one table's ``facts`` to stored rows, replacing ``row`` with its id before the replay.

    The result is materialized so it can be broadcast if small. Keying it by id avoids building row
    identifiers for the stored rows.
    """
    return materialize(
        facts.withColumn("row", cells.extract_slot_id(col("row"))).dropna(subset="row")
    )


def get_final_states(outcomes: DataFrame) -> DataFrame:
    """Return ``(target, row, last_id, deleted)`` for each inserted, rekeyed or deleted row."""
    changes = outcomes.filter("applied AND op <> 'UPDATE'")
    return changes.groupBy("target", "row").agg(
        expr("max_by(coalesce(new_id, key), at) AS last_id"),
        expr("bool_or(op = 'DELETE') AS deleted"),
    )


def get_table_final_states(table: Table, final_states: DataFrame) -> DataFrame:
    """Return one table's ``(row, last_id, deleted)`` from :func:`get_final_states` output."""
    return final_states.filter(col("target") == table.name).drop("target")


def _keys_of(table: Table) -> list[tuple[str, Table, OnDelete]]:
    """List ``(column, referenced table, on_delete)`` for the primary key, then each foreign key."""
    foreign_keys = [(fk.column, fk.parent, fk.on_delete) for fk in table.foreign_keys]
    return [(table.key, table, OnDelete.CASCADE), *foreign_keys]


def _propagate_key_changes(
    df: DataFrame,
    column: str,
    referenced_row: Column,
    final_states: DataFrame,
    on_delete: OnDelete,
) -> DataFrame:
    """Set ``column`` to the referenced row's final id, or apply ``on_delete`` if it was deleted."""
    final_states = final_states.withColumnRenamed("row", "meant")
    joined = lookup(
        df.withColumn("meant", referenced_row), final_states, "meant", "left"
    )
    not_deleted = expr("deleted IS NOT TRUE")
    joined = joined.withColumn(column, when(not_deleted, coalesce("last_id", column)))
    return (
        joined.filter(not_deleted) if on_delete is OnDelete.CASCADE else joined
    ).select(*df.columns)


def apply_final_states(
    table: Table, df: DataFrame, final_states: DataFrame
) -> DataFrame:
    """Apply deletes and key changes to ``df``, using its ``row`` and ``parents`` identifiers."""
    row_identifiers = [
        col("row"),
        *(col("parents")[index] for index in range(len(table.foreign_keys))),
    ]
    for referenced_row, (column, referenced_table, on_delete) in zip(
        row_identifiers, _keys_of(table)
    ):
        df = df.withColumn(column, cells.extract_slot_id(referenced_row))
        df = _propagate_key_changes(
            df,
            column,
            referenced_row,
            get_table_final_states(referenced_table, final_states),
            on_delete,
        )
    return df


def apply_final_states_to_stored(
    table: Table, stored_rows: DataFrame, final_states: Database
) -> DataFrame:
    """Apply deletes and key changes to stored rows, like :func:`apply_final_states`.

    ``final_states`` maps each table to its final states, keyed by :func:`by_first_id`.
    """
    for column, referenced_table, on_delete in _keys_of(table):
        stored_rows = _propagate_key_changes(
            stored_rows, column, col(column), final_states[referenced_table], on_delete
        )
    return stored_rows
