"""Replay logic shared by the three databases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mortise.operators import admission, lifetimes
from mortise.operators.joins import union_all
from mortise.operators.key_log import KeyLog, Settlement
from mortise.operators.keys import assign_ids, get_max_id
from mortise.operators.merge import get_latest_values
from mortise.operators.referential import Database
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.tables import Table
from mortise.sources.scratch import materialize
from mortise.sources.source import Source
from mortise.sources.store import Store

_KEY_REQUEST_COLUMNS = ("request_id", "at", "op", "target", "id", "new_id")


def get_final_tables(histories: Database) -> dict[str, DataFrame]:
    """Return each table's state at the end of the log, keyed by table name."""
    return {
        table.name: lifetimes.filter_live_rows(history).select(*table.names)
        for table, history in histories.items()
    }


class Replay:
    """Replay state for one database, collecting request outcomes as they are resolved.

    ``progress`` is the checkpoint store, used to avoid repeating work after a restart.
    """

    def __init__(self, source: Source, progress: Store):
        self.source = source
        self.progress = progress
        self._outcomes: list[DataFrame] = []

    def record(self, requests: DataFrame, key: str | None = "id") -> None:
        """Record each request's final ``outcome`` and, if accepted, its row's ``key``."""
        row_key = f"CAST(IF(outcome = '{admission.ACCEPTED}', {key or 'NULL'}, NULL) AS string)"
        self._outcomes.append(
            requests.selectExpr("request_id", "outcome", f"{row_key} AS row_key")
        )

    def outcomes(self) -> DataFrame:
        """Return all recorded outcomes."""
        return union_all(self._outcomes)

    def requests(self, table: Table, op: str) -> DataFrame:
        """Read the table's ``op`` requests, with the target ``row_id`` copied to ``id``."""
        return self.source.requests(table.name, op).withColumn("id", col("row_id"))

    def admit(self, table: Table, judged: DataFrame) -> DataFrame:
        """Record already rejected inserts, and assign the rest an ``id`` and a logical time ``at``.

        As with a database sequence, an id is consumed even if the insert later fails.
        """
        judged = materialize(judged.drop("payload"))
        self.record(admission.refused(judged), key=None)
        inserts = admission.accepted(judged).withColumn(
            "new_id", lit(None).cast("bigint")
        )
        if "at" not in inserts.columns:
            inserts = inserts.withColumn("at", col("request_id"))
        if "id" not in inserts.columns:
            inserts = assign_ids(
                inserts, get_max_id(self.source.delivered(table)), ["request_id"]
            )
        return inserts

    def key_requests(
        self,
        delete_tables: Sequence[Table],
        rekey_tables: Sequence[Table],
        feed: Table = APP_REQUESTS,
    ) -> DataFrame:
        """Read the deletes and key changes that go into a :class:`KeyLog`."""

        def read_requests(
            tables: Sequence[Table], op: str, *extra_columns: str
        ) -> DataFrame:
            names = [table.name for table in tables]
            return self.source.requests(
                names, op, "target", "op", "row_id", *extra_columns, feed=feed
            )

        def validate_rekeys(table: Table) -> DataFrame:
            requests = read_requests([table], "REKEY", "new_id").withColumn(
                "id", col("new_id")
            )
            return admission.reject_invalid(
                admission.mark_all_accepted(requests), table, ["id"]
            )

        deletes = read_requests(delete_tables, "DELETE")
        rekeys = union_all(map(validate_rekeys, rekey_tables))
        self.record(admission.refused(rekeys), key=None)
        return union_all([deletes, admission.accepted(rekeys)]).withColumns(
            {"id": col("row_id"), "at": col("request_id")}
        )

    def settle(
        self, requests: Sequence[DataFrame], db: Database, parents: Sequence[Table]
    ) -> Settlement:
        """Resolve a :class:`KeyLog`, resuming from the last checkpointed pass."""
        log = KeyLog(
            union_all(df.select(*_KEY_REQUEST_COLUMNS) for df in requests), db, parents
        )
        checkpoint = (
            self.progress.read("applied") if self.progress.has("applied") else None
        )
        return log.settle(
            lambda applied: self.progress.write("applied", applied), checkpoint
        )

    def deaths(self, table: Table, history: DataFrame) -> DataFrame:
        """Return ``(id, request_id)`` for the rows that the table's DELETE requests remove."""
        return lifetimes.find_first_deletes(self.requests(table, "DELETE"), history)

    def record_deletes(self, table: Table, history: DataFrame) -> None:
        """Record DELETEs that removed a row of ``history`` as accepted, and the rest as missing."""
        applied_deletes = history.filter(f"died < {lifetimes.MAX_TIME}L").selectExpr(
            "id", "died AS request_id", f"'{admission.ACCEPTED}' AS outcome"
        )
        deletes = self.requests(table, "DELETE").join(
            applied_deletes, ["id", "request_id"], "left"
        )
        self.record(deletes.fillna(admission.MISSING, "outcome"))

    def edits(
        self,
        judged: DataFrame,
        history: DataFrame,
        columns: Sequence[str],
        key: str = "id",
    ) -> DataFrame:
        """Reject updates to missing rows, record all outcomes, and return the latest values."""
        judged = materialize(
            lifetimes.reject_outside_lifetime(judged.drop("payload"), history, key)
        )
        self.record(judged, key)
        return get_latest_values(
            admission.accepted(judged), key, columns, order_by=["request_id"]
        )
