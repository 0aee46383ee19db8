"""The write log replay job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mortise.operators.joins import union_all
from mortise.plans.replay.campus import replay_campus
from mortise.plans.replay.estate import replay_estate
from mortise.plans.replay.restaurant import replay_restaurant
from mortise.plans.replay.steps import Replay
from mortise.schemas.campus import CAMPUS_TABLES
from mortise.schemas.estate import COLLECTIONS, LISTINGS
from mortise.schemas.requests import APP_REQUESTS
from mortise.schemas.restaurant import RESTAURANT_TABLES
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store

UNSUPPORTED = "unsupported"

_INPUTS = (*RESTAURANT_TABLES, *CAMPUS_TABLES, LISTINGS, APP_REQUESTS)
_DATABASES = {
    "restaurant": (replay_restaurant, RESTAURANT_TABLES),
    "campus": (replay_campus, CAMPUS_TABLES),
    "estate": (replay_estate, COLLECTIONS),
}


def _replay_database(source: Source, store: Store, origin: str, name: str) -> DataFrame:
    """Replay one database, unless already done for this input, and return its request outcomes."""
    replay_fn, tables = _DATABASES[name]
    progress = Store(store.spark, f"{store.root}/progress/{origin}/{name}")
    if not all(store.is_stamped(table.name, origin) for table in tables):
        replay = Replay(source, progress)
        store.write_all(replay_fn(replay))
        progress.write("outcomes", replay.outcomes())
        for table in tables:
            store.stamp(table.name, origin)
    return progress.read("outcomes")


def replay_write_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all inserts, updates, deletes and key changes as if run serially in arrival order.

    Each request sees the effects of earlier ones, and all constraints are enforced: referenced rows
    must exist, keys stay unique, deletes cascade, set null or are restricted, key changes cascade
    to all children, and a new order's subtotal is the total of its lines. A reservation statement
    commits atomically at its last row. Stored rows are not validated, and a stored dangling
    reference, such as a course's department, resolves to the first row that is assigned that key.

    An interrupted run resumes when restarted with the same directories: completed databases are
    skipped, and the others continue from the last checkpointed pass over their log.

    Writes the twelve tables and four collections. Columns, for every write request: ``request_id,
    target, op, outcome, row_key``. The outcome is accepted, malformed, invalid, orphan, duplicate,
    rolled_back, missing, blocked or, for a request type that no application sends, unsupported.
    ``row_key`` is the key of the row that an accepted request wrote, as of that write.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    origin = f"replay-{source.fingerprint(_INPUTS)}"
    outcomes = store.side_by_side(
        {
            name: partial(_replay_database, source, store, origin, name)
            for name in _DATABASES
        }
    )
    writes = source.rows(APP_REQUESTS, "target", "op").filter("op <> 'FIND'")
    return writes.join(union_all(outcomes.values()), "request_id", "left").fillna(
        UNSUPPORTED, "outcome"
    )
