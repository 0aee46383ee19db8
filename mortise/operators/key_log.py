"""Resolve interdependent inserts, restricted deletes and key changes with sequential semantics.

Whether a request succeeds depends on which earlier ones did: a delete is blocked by a child that
was inserted for a parent that got its key from a key change, and so on. Instead of replaying the
log sequentially, this module uses fixed-point iteration: it starts from estimated outcomes and
evaluates all requests in parallel, each against the state implied by the *earlier* outcomes, until
no outcome changes. Since an outcome depends only on earlier ones, the result is identical to
applying the log one request at a time. A chain of key changes of any length takes one iteration
(:mod:`mortise.operators.key_chains`), as does a key that is repeatedly inserted and deleted.
Another iteration is needed only when an outcome changes that of a different request type.

``row`` is a row identifier that is stable across key changes. A ``(target, id)`` pair is a *slot*,
which different rows can occupy over time. See :mod:`mortise.operators.lifetimes` for histories.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from mortise.operators import admission
from mortise.operators.joins import lookup, union_all
from mortise.operators.key_chains import build_dependency_links, predict_moved_rows
from mortise.operators.lifetimes import (
    MIN_TIME,
    INSERTED,
    STORED,
    find_probes_with_held_tokens,
    same_rows,
)
from mortise.operators.ordering import running_max
from mortise.operators.referential import BLOCKED, Database, references_to
from mortise.schemas.tables import OnDelete, Table
from mortise.sources.scratch import materialize, materialize_all, scratch_scope

_SLOT_KEY = ["target", "id"]
_LIFETIME_COLUMNS = ["request_id", "born", "died"]
_ROW_ID_SQL = "IF(request_id IS NULL, target || '/' || id, '#' || request_id)"

_OUTCOME_SQL = f"""CASE
    WHEN op = 'INSERT' AND orphaned THEN '{admission.ORPHAN}'
    WHEN op = 'INSERT' AND (occupant IS NOT NULL OR held) THEN '{admission.DUPLICATE}'
    WHEN op <> 'INSERT' AND occupant IS NULL THEN '{admission.MISSING}'
    WHEN op = 'DELETE' AND held THEN '{BLOCKED}'
    WHEN op = 'REKEY' AND new_id_taken THEN '{admission.DUPLICATE}'
    ELSE '{admission.ACCEPTED}'
END"""


def _named(history: DataFrame, table: Table) -> DataFrame:
    return history.withColumn("target", lit(table.name)).withColumn(
        "row", expr(_ROW_ID_SQL)
    )


def _list_references(db: Database, parents: Collection[Table]) -> DataFrame:
    """List foreign key references. ``holder`` is the referencing row if this log can delete it."""
    references = (
        _named(db[table], table).selectExpr(
            *_LIFETIME_COLUMNS,
            "row AS holder" if table in parents else "CAST(NULL AS string) AS holder",
            f"'{fk.parent.name}' AS target",
            f"{fk.column} AS id",
            f"{fk.on_delete is OnDelete.RESTRICT} AS restricts",
        )
        for parent in parents
        for table, fk in references_to(db, parent)
    )
    return union_all(references).filter("id IS NOT NULL")


def _claims(db: Database, parents: Collection[Table]) -> DataFrame:
    """List the unique key values of parent rows, each as a ``token`` with its ``holder``."""
    claims = (
        _named(db[table], table)
        .withColumn("token", explode(admission.unique_key_tokens(table.unique)))
        .selectExpr(*_LIFETIME_COLUMNS, "row AS holder", "target || token AS token")
        for table in parents
    )
    return union_all(claims).filter("token IS NOT NULL")


def _probes(
    requests: DataFrame, references: DataFrame, parents: Collection[Table]
) -> DataFrame:
    """List the slots that each request reads, with the role ``own``, ``new`` or ``parent``."""
    key_probes = requests.filter(
        col("target").isin([table.name for table in parents])
    ).selectExpr(
        "request_id",
        "at",
        "op",
        "target",
        "stack(2, 'own', id, 'new', new_id) AS (role, id)",
    )
    parent_probes = references.filter(INSERTED).selectExpr(
        "*", "born AS at", "'parent' AS role"
    )
    return union_all([key_probes.filter("id IS NOT NULL"), parent_probes])


def _find_first_key_owners(writes: DataFrame) -> DataFrame:
    """Return each key's first ``row`` and start time ``since``, to resolve stored references."""
    first_owner = min_by("row", "at").alias("row"), F.min("at").alias("since")
    return writes.filter("row IS NOT NULL").groupBy(*_SLOT_KEY).agg(*first_owner)


class KeyLog:
    """A log of one database's requests that can conflict on keys, and their effect on its rows.

    ``requests`` has ``request_id, at, op, target, id, new_id``; those with the same ``at`` form one
    atomic statement. ``db`` holds the histories as they would be if every insert succeeded.
    ``parents`` are the tables targeted by the deletes and key changes. Rows of the other tables
    must already have their deletion time, ``died``, set.
    """

    def __init__(self, requests: DataFrame, db: Database, parents: Collection[Table]):
        references = _list_references(db, parents)
        claims = _claims(db, parents)
        # An insert can only affect other outcomes by taking a key or restricting a parent's delete.
        self.influential = [
            table.name
            for table in db
            if table in parents
            or any(fk.on_delete is OnDelete.RESTRICT for fk in table.foreign_keys)
        ]
        self.requests = materialize(requests)
        self.probes = materialize(_probes(self.requests, references, parents))
        self.links = build_dependency_links(self.requests)

        # Prune the stored tables once, up front, to the rows that are relevant to this log.
        slots = union_all(
            _named(db[table], table).filter(STORED).select(*_SLOT_KEY, "row")
            for table in parents
        )
        probed_keys = self.probes.select(*_SLOT_KEY).distinct()
        changed_keys = (
            self.probes.filter("op <> 'INSERT'").select(*_SLOT_KEY).distinct()
        )
        children = lookup(
            references.filter(f"{STORED} AND restricts"),
            changed_keys,
            _SLOT_KEY,
            "left_semi",
        )
        inserted_tokens = claims.filter(INSERTED).select("token").distinct()
        self.stored_slots, self.stored_children, self.claims = materialize_all(
            lookup(slots, probed_keys, _SLOT_KEY, "left_semi"),
            children.groupBy(*_SLOT_KEY, "holder").agg(F.max("died").alias("died")),
            lookup(claims, inserted_tokens, "token", "left_semi"),
        )

    def settle(
        self,
        save_checkpoint: Callable[[DataFrame], DataFrame],
        checkpoint: DataFrame | None = None,
    ) -> "Settlement":
        """Resolve every request's outcome by iterating to a fixed point.

        ``save_checkpoint`` persists the requests that an iteration assumes are applied, and returns
        the persisted copy. Pass the latest ``checkpoint`` to resume; every starting point converges
        to the same result.
        """
        assumed = self._first_guess() if checkpoint is None else checkpoint
        while True:
            with scratch_scope(self.requests.sparkSession) as outer_scope:
                writes = self._writes(assumed)
                reads = self._look(writes)
                outcomes = materialize(self._judge(assumed, writes, reads))
                applied = self._applied(outcomes)
                if same_rows(assumed, applied, ["request_id", "row"]):
                    return outer_scope.run(
                        Settlement, outcomes, _find_first_key_owners(writes), reads
                    )
                assumed = outer_scope.run(
                    save_checkpoint, self._along_chains(applied, reads)
                )

    def _first_guess(self) -> DataFrame:
        """Build the initial estimate: all inserts and key changes, plus deletes of reused keys."""
        row_id_sql = "IF(op = 'INSERT', '#' || request_id, target || '/' || id) AS row"
        candidates = self.requests.selectExpr("*", row_id_sql)
        assumed = candidates.filter("op <> 'DELETE'")
        reused = (
            candidates.filter("op = 'INSERT'")
            .groupBy(*_SLOT_KEY)
            .count()
            .filter("count > 1")
        )
        if reused.isEmpty():
            return assumed
        insert = when(col("op") == "INSERT", struct("at", "row"))
        timeline = lookup(candidates, reused, _SLOT_KEY, "left_semi")
        timeline = running_max(timeline, "last", insert, _SLOT_KEY, ["at"])
        deletes = timeline.filter("op = 'DELETE' AND last IS NOT NULL")
        return materialize(
            assumed.union(deletes.select(*self.requests.columns, "last.row"))
        )

    def _applied(self, outcomes: DataFrame) -> DataFrame:
        affects_others = col("target").isin(self.influential)
        return admission.accepted(outcomes).filter(affects_others).drop("outcome")

    def _along_chains(self, applied: DataFrame, reads: DataFrame) -> DataFrame:
        if self.links.isEmpty():
            return applied
        predicted = predict_moved_rows(self.links, reads)
        key_changes = self.requests.join(predicted.dropna(), "request_id")
        return applied.join(predicted, "request_id", "left_anti").unionByName(
            key_changes
        )

    def _writes(self, applied: DataFrame) -> DataFrame:
        """List the timestamped writes to each slot; a null ``row`` frees the slot."""
        return union_all(
            [
                self.stored_slots.withColumn("at", lit(MIN_TIME)),
                applied.selectExpr(
                    *_SLOT_KEY, "at", "IF(op = 'INSERT', row, NULL) AS row"
                ),
                applied.filter("op = 'REKEY'").selectExpr(
                    "target", "new_id AS id", "at", "row"
                ),
            ]
        )

    def _look(self, writes: DataFrame) -> DataFrame:
        """As-of join each probe to its slot's previous write, adding ``row`` and ``written_at``."""
        writes = writes.selectExpr(*_SLOT_KEY, "at", "struct(at, row) AS write")
        timeline = union_all([self.probes, writes])
        order_by = ["at", asc_nulls_last("request_id")]
        timeline = running_max(timeline, "write", col("write"), _SLOT_KEY, order_by)
        output_columns = *self.probes.columns, "write.row", "write.at AS written_at"
        return materialize(
            timeline.filter("request_id IS NOT NULL").selectExpr(*output_columns)
        )

    def _held(
        self, applied: DataFrame, writes: DataFrame, reads: DataFrame
    ) -> DataFrame:
        """Find inserts whose unique key is in use and deletes restricted by a live child row."""
        new_children = reads.filter("restricts")
        stored_children = lookup(
            self.stored_children, _find_first_key_owners(writes), _SLOT_KEY
        )
        stored_children = stored_children.withColumnRenamed("since", "born")
        children = union_all([new_children, stored_children]).withColumnRenamed(
            "row", "token"
        )
        intervals = union_all([children, self.claims]).dropna(subset="token")
        intervals = intervals.filter(STORED).unionByName(
            intervals.join(applied.select("request_id"), "request_id", "left_semi")
        )
        delete_times = applied.filter("op = 'DELETE'").groupBy("row").agg(F.min("at"))
        intervals = lookup(
            intervals, delete_times.toDF("holder", "deleted"), "holder", "left"
        )

        inserts = self.claims.selectExpr("request_id", "token", "born AS at")
        deletes = reads.filter("op = 'DELETE'").selectExpr(
            "request_id", "row AS token", "at"
        )
        return find_probes_with_held_tokens(
            inserts.union(deletes).dropna(),
            intervals.withColumn("died", least("died", "deleted")),
        )

    def _judge(
        self, applied: DataFrame, writes: DataFrame, reads: DataFrame
    ) -> DataFrame:
        conflicts = self._held(applied, writes, reads).withColumn("role", lit("held"))
        checks = (
            union_all([reads, conflicts])
            .groupBy("request_id")
            .agg(
                expr("max(IF(role = 'own', row, NULL)) AS occupant"),
                expr("bool_or(role = 'new' AND row IS NOT NULL) AS new_id_taken"),
                expr("bool_or(role = 'parent' AND row IS NULL) AS orphaned"),
                expr("bool_or(role = 'held') AS held"),
            )
        )
        outcomes = self.requests.join(checks, "request_id", "left").selectExpr(
            *self.requests.columns,
            f"{_OUTCOME_SQL} AS outcome",
            "IF(op = 'INSERT', '#' || request_id, occupant) AS row",
        )
        # Only an orphan row can fail a statement, as statements never insert rows with unique keys.
        failed = reads.filter("role = 'parent' AND row IS NULL").selectExpr(
            "at", "true AS failed"
        )
        rolled_back = when(
            col("failed") & admission.is_accepted(), admission.ROLLED_BACK
        )
        return (
            lookup(outcomes, failed.distinct(), "at", "left")
            .withColumn("outcome", coalesce(rolled_back, "outcome"))
            .drop("failed")
        )


class Settlement:
    """The final outcomes (``verdicts``) of a :class:`KeyLog` and each row's resulting state."""

    def __init__(
        self, outcomes: DataFrame, first_key_owners: DataFrame, reads: DataFrame
    ):
        changes = admission.accepted(outcomes).filter("op <> 'INSERT'")
        self._has_inserts = not outcomes.filter("op = 'INSERT'").isEmpty()
        self._kinds_of_change = set(changes.select("target", "op").distinct().collect())
        final_states = changes.groupBy("row").agg(
            expr("max_by(new_id, at) FILTER (WHERE op = 'REKEY') AS new_id"),
            expr("min(at) FILTER (WHERE op = 'DELETE') AS deleted"),
        )
        resolved = reads.filter("role = 'parent' OR op = 'INSERT'").selectExpr(
            "request_id", *_SLOT_KEY, "IF(role = 'own', '#' || request_id, row) AS row"
        )
        state = struct("row", "new_id", "deleted").alias("fate")
        self.verdicts, self._of_stored, self._of_inserted = materialize_all(
            outcomes,
            lookup(first_key_owners, final_states, "row", "left").select(
                *_SLOT_KEY, state
            ),
            lookup(resolved, final_states, "row", "left").select(
                "request_id", *_SLOT_KEY, state
            ),
        )

    def with_fate(self, history: DataFrame, column: str, parent: Table) -> DataFrame:
        """Add ``fate``, the final state of the row that ``column`` references.

        The struct holds the ``row``, its ``new_id`` and the time it was ``deleted``. It is null for
        keys that the log does not touch.
        """
        is_parent = col("target") == parent.name
        stored_states = self._of_stored.filter(is_parent).selectExpr(
            f"id AS {column}", "fate"
        )
        stored = lookup(history.filter(STORED), stored_states, column, "left")
        if not self._has_inserts:
            return stored
        inserted_states = self._of_inserted.filter(is_parent).drop("target")
        inserted = history.filter(INSERTED).join(
            inserted_states.withColumnRenamed("id", column),
            ["request_id", column],
            "left",
        )
        return stored.unionByName(inserted)

    def without_refused(self, history: DataFrame) -> DataFrame:
        """Drop the rows whose insert was rejected."""
        rejected = admission.refused(self.verdicts).select("request_id")
        inserted = history.filter(INSERTED).join(rejected, "request_id", "left_anti")
        return history.filter(STORED).unionByName(inserted)

    def apply(self, table: Table, history: DataFrame) -> DataFrame:
        """Return the history produced by the accepted requests, with final key values."""
        return self.follow_keys(table, self.without_refused(history))

    def follow_keys(self, table: Table, history: DataFrame) -> DataFrame:
        """Propagate key changes and deletes through a history that has no rejected inserts."""
        foreign_keys = [
            (fk.column, fk.parent, fk.on_delete) for fk in table.foreign_keys
        ]
        for column, parent, on_delete in [
            (table.key, table, OnDelete.CASCADE),
            *foreign_keys,
        ]:
            propagated_ops = (
                ["REKEY"] if on_delete is OnDelete.RESTRICT else ["REKEY", "DELETE"]
            )
            if self._kinds_of_change.isdisjoint(
                (parent.name, op) for op in propagated_ops
            ):
                continue
            updates = {column: coalesce("fate.new_id", column)}
            if on_delete is OnDelete.CASCADE:
                updates["died"] = least("died", "fate.deleted")
            elif on_delete is OnDelete.SET_NULL:
                updates[column] = when(isnull("fate.deleted"), updates[column])
            history = (
                self.with_fate(history, column, parent)
                .withColumns(updates)
                .drop("fate")
            )
        return history
