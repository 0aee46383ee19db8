"""Enforce foreign keys on a stream by buffering child rows until their parents are stored.

A row with a missing parent is appended to its table's ``held`` buffer, where it never expires and
is never rewritten. Each parent is stored only once, so a batch only needs to retry held rows that
reference a parent stored in that batch. These joins run on each micro-batch as a static DataFrame,
where Spark can split a skewed parent key across tasks; a stream-stream join would send all of its
children to one task.

Every incoming row is stored, held or quarantined, so those tables record which ids have been seen,
and the streaming query itself is stateless.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from mortise.operators import admission
from mortise.operators.constraints import normalize_enum_values
from mortise.operators.joins import lookup, filter_by_key_ranges, union_all
from mortise.plans.writing import get_quarantine_name
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize
from mortise.sources.source import Source
from mortise.sources.store import Store
from mortise.streaming.runner import process_available_batches
from mortise.streaming.tables import BatchTable

STORED, WAITING = "stored", "waiting"


def _semi_join_keys(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    return lookup(df, keys_df.toDF(column).distinct(), column, "left_semi")


def _prune_and_filter_by_keys(
    df: DataFrame, column: str, keys_df: DataFrame
) -> DataFrame:
    return _semi_join_keys(
        filter_by_key_ranges(df, column, keys_df.toDF(column)), column, keys_df
    )


class ForeignKeyEnforcer:
    """Ingests ``tables`` with foreign key checks. Other parents are static source tables."""

    def __init__(self, source: Source, store: Store, tables: Sequence[Table]):
        self.source = source
        self.store = store
        self.tables = tables
        self.stored, self.held, self.refused = (
            {table: BatchTable(store, pattern.format(table.name)) for table in tables}
            for pattern in ("{}", "held/{}", get_quarantine_name("{}"))
        )

    def run(self, files_per_batch: int) -> None:
        """Process all available files, ingesting each row exactly once."""
        streams = {
            table: self.source.stream(table, files_per_batch) for table in self.tables
        }
        initial_dfs = {}
        for table, df in streams.items():
            initial_dfs |= dict.fromkeys([self.stored[table], self.held[table]], df)
            initial_dfs[self.refused[table]] = admission.mark_all_accepted(df)
        self.store.side_by_side(
            {t: partial(t.create, df) for t, df in initial_dfs.items()}
        )
        incoming_df = union_all(
            df.withColumn("_table", lit(t.name)) for t, df in streams.items()
        )
        process_available_batches(incoming_df, self.store, "references", self._admit)

    def outcomes(self) -> DataFrame:
        """Return ``(table_name, id, outcome, waits_for)`` for every ingested row."""
        outcome_dfs = []
        for table in self.tables:
            stored_df, held_df = self.stored[table].read(), self.held[table].read()
            parent_keys = {
                fk.column: _semi_join_keys(
                    self._keys(fk.parent), "id", held_df.select(fk.column)
                )
                for fk in table.foreign_keys
            }
            resolved_df = _semi_join_keys(
                stored_df.select("id"), "id", held_df.select("id")
            )
            waiting_df = admission.mark_all_accepted(
                held_df.join(resolved_df, "id", "left_anti")
            )
            waiting_df = admission.reject_orphans(waiting_df, parent_keys, WAITING)
            table_outcomes = [
                stored_df.select("id", lit(STORED).alias("outcome")),
                self.refused[table].read().select("id", "outcome"),
                waiting_df.selectExpr(
                    "id", "outcome", "split_part(reasons[0], ':', 1) AS waits_for"
                ),
            ]
            outcome_dfs.append(
                union_all(table_outcomes).select(
                    lit(table.name).alias("table_name"), "*"
                )
            )
        return union_all(outcome_dfs)

    def _keys(self, table: Table) -> DataFrame:
        is_streamed = table in self.stored
        return (
            self.stored[table].read().select("id")
            if is_streamed
            else self.source.keys(table)
        )

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch's tables in topological order, so parents are stored before children."""
        newly_stored: dict[Table, DataFrame] = {}
        while pending := [table for table in self.tables if table not in newly_stored]:
            ready = [
                t
                for t in pending
                if all(fk.parent not in pending for fk in t.foreign_keys)
            ]
            steps = {
                t: partial(self._admit_table, t, batch_df, batch_id, newly_stored)
                for t in ready
            }
            newly_stored |= self.store.side_by_side(steps)

    def _unseen(self, table: Table, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate rows by id and drop ids seen in earlier batches."""
        deduplicated_df = incoming_df.dropDuplicates(["id"])
        if batch_id == 0:
            return deduplicated_df
        stored_df, held_df, rejected_df = (
            sinks[table].read(before=batch_id).select("id")
            for sinks in (self.stored, self.held, self.refused)
        )
        seen_df = _prune_and_filter_by_keys(
            union_all([stored_df, held_df, rejected_df]), "id", incoming_df.select("id")
        )
        seen_df = seen_df.union(rejected_df.filter("id IS NULL")).toDF("_seen")
        return deduplicated_df.join(seen_df, expr("id <=> _seen"), "left_anti")

    def _parent_keys(
        self,
        parent: Table,
        lookup_keys_df: DataFrame,
        batch_id: int,
        newly_stored: dict[Table, DataFrame],
    ) -> DataFrame:
        """Return stored ids of ``parent``, including at least those matching ``lookup_keys_df``."""
        if parent not in newly_stored:
            return _prune_and_filter_by_keys(
                self.source.keys(parent), "id", lookup_keys_df
            )
        new_keys_df = newly_stored[parent].select("id")
        if batch_id == 0:
            return new_keys_df
        previous_keys_df = self.stored[parent].read(before=batch_id).select("id")
        return new_keys_df.union(
            _prune_and_filter_by_keys(previous_keys_df, "id", lookup_keys_df)
        )

    def _admit_table(
        self,
        table: Table,
        batch_df: DataFrame,
        batch_id: int,
        newly_stored: dict[Table, DataFrame],
    ) -> DataFrame:
        incoming_df = batch_df.filter(col("_table") == table.name).select(*table.names)
        new_df = admission.mark_all_accepted(self._unseen(table, incoming_df, batch_id))
        new_df = admission.reject_invalid(new_df, table).withColumn("_new", lit(True))
        held_df = self.held[table].read(before=batch_id)
        retry_dfs = [
            _prune_and_filter_by_keys(
                held_df, fk.column, newly_stored[fk.parent].select("id")
            )
            for fk in table.foreign_keys
            if batch_id > 0 and fk.parent in newly_stored
        ]
        if retry_dfs:
            retry_dfs = [
                admission.mark_all_accepted(
                    materialize(union_all(retry_dfs).distinct())
                )
            ]
        children_df = union_all([incoming_df, *retry_dfs])
        parent_keys = {
            fk.column: self._parent_keys(
                fk.parent, children_df.select(fk.column), batch_id, newly_stored
            )
            for fk in table.foreign_keys
        }
        candidates_df = union_all([new_df, *retry_dfs])
        validated_df = materialize(
            admission.reject_orphans(candidates_df, parent_keys, WAITING)
        )
        outcome = col("outcome")
        normalized_df = normalize_enum_values(validated_df, table)
        outputs = {
            self.stored[table]: admission.accepted(normalized_df).select(*table.names),
            self.held[table]: normalized_df.filter(outcome == WAITING)
            .filter("_new")
            .select(*table.names),
            self.refused[table]: validated_df.filter(outcome == admission.INVALID).drop(
                "_new"
            ),
        }
        writes = {
            target: partial(target.write, df, batch_id)
            for target, df in outputs.items()
        }
        return self.store.side_by_side(writes)[self.stored[table]]
