"""Load raw rows into a relational database, enforcing all of its constraints."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from mortise.operators import admission
from mortise.operators.constraints import normalize_enum_values
from mortise.operators.joins import union_all
from mortise.plans.writing import get_quarantine_name
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.tables import Table
from mortise.sources.catalog import create_tables, publish_tables
from mortise.sources.scratch import materialize
from mortise.sources.source import Source
from mortise.sources.store import Store

LOADED = "loaded"


class DatabaseLoad:
    """A resumable load of a domain's tables. The caller must load parents before their children.

    Each table is stamped with the input fingerprint. A rerun on the same input skips completed
    tables and loads the rest.
    """

    def __init__(
        self, source: Source, store: Store, domain: str, tables: Sequence[Table]
    ):
        self.source = source
        self.store = store
        self.tables = tables
        self.database = create_tables(
            store, domain, {table.name: table.ddl for table in tables}
        )
        reads_requests = not all(table.landed for table in tables)
        self.origin = source.fingerprint(
            [*tables, APP_REQUESTS] if reads_requests else tables
        )
        self.loaded: dict[Table, DataFrame] = {}
        self.quarantined: dict[Table, DataFrame] = {}

    def resume(self, *tables: Table) -> bool:
        """Reuse the tables if all were already loaded from this input. Return True if so."""
        if not all(self.store.is_stamped(table.name, self.origin) for table in tables):
            return False
        for table in tables:
            self.loaded[table] = self.store.read(table.name)
            self.quarantined[table] = self.store.read(get_quarantine_name(table.name))
        return True

    def screen(
        self,
        table: Table,
        judged: DataFrame | None = None,
        pending: Mapping[Table, DataFrame] | None = None,
    ) -> DataFrame:
        """Validate the table's rows against its row-level and foreign key constraints.

        Rows are read from the source unless ``judged`` supplies partially validated ones.
        ``pending`` holds parent rows that have been accepted but not yet written.
        """
        judged = (
            admission.mark_all_accepted(self.source.rows(table))
            if judged is None
            else judged
        )
        parents = {**self.loaded, **(pending or {})}
        parent_keys = {
            fk.column: parents[fk.parent].select(fk.parent.key)
            for fk in table.foreign_keys
        }
        return materialize(
            admission.reject_orphans(
                admission.reject_invalid(judged, table), parent_keys
            )
        )

    def write(self, table: Table, judged: DataFrame) -> None:
        """Write the accepted rows and quarantine the rejected ones."""
        valid_df = normalize_enum_values(admission.accepted(judged), table).select(
            *table.names
        )
        quarantine = get_quarantine_name(table.name)
        written = self.store.write_all(
            {table.name: valid_df, quarantine: admission.refused(judged)}
        )
        self.loaded[table], self.quarantined[table] = (
            written[table.name],
            written[quarantine],
        )
        self.store.mark_without_copies(table.name)
        self.store.stamp(table.name, self.origin)

    def load(self, table: Table) -> None:
        """Validate and write a table. On a unique key conflict, keep the row with the lowest id."""
        if not self.resume(table):
            validated = admission.refuse_duplicates(
                self.screen(table), table.unique, table.key
            )
            self.write(table, validated)

    def load_together(self, *tables: Table) -> None:
        """Load tables in parallel. They must not reference each other."""
        self.store.side_by_side({table: partial(self.load, table) for table in tables})

    def finish(self) -> DataFrame:
        """Publish the tables to the catalog and return row counts by table and outcome."""
        publish_tables(self.store, self.database, (table.name for table in self.tables))
        outcomes = union_all(
            df.select(lit(table.name).alias("table_name"), "outcome")
            for table in self.tables
            for df in (
                self.loaded[table].withColumn("outcome", lit(LOADED)),
                self.quarantined[table],
            )
        )
        return outcomes.groupBy("table_name", "outcome").agg(count("*").alias("n_rows"))
