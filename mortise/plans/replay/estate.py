"""Replay the write log against the estate agency's collections."""

from functools import partial

from pyspark.sql import DataFrame

from mortise.operators import admission
from mortise.operators.lifetimes import build_history
from mortise.plans.estate.arrivals import (
    to_storage_format,
    validate_documents,
    with_ids,
)
from mortise.plans.estate.changes import apply_listing_edits
from mortise.plans.replay.steps import Replay
from mortise.schemas.documents import Collection
from mortise.schemas.estate import COLLECTIONS, EDITABLE_FIELDS, LISTING_EDIT, LISTINGS
from mortise.session import run_in_parallel
from mortise.sources.scratch import materialize


def _replay_inserts(replay: Replay, collection: Collection) -> DataFrame:
    source = replay.source
    stored = source.rows(LISTINGS) if collection.name == LISTINGS.name else None
    validated = materialize(
        validate_documents(source.requests(collection.name, "INSERT"), collection)
    )
    if collection.unique:
        validated = admission.refuse_duplicates_in_turn(
            validated, collection.unique, "request_id", stored, optional="_id"
        )
    documents = materialize(with_ids(admission.accepted(validated), stored))
    documents = to_storage_format(documents, collection, "request_id", "outcome")
    replay.record(admission.refused(validated), key=None)
    replay.record(documents, "_id")
    return documents.drop("outcome")


def replay_estate(replay: Replay) -> dict[str, DataFrame]:
    """Return the final state of the four collections. All except listings start empty."""
    source = replay.source
    inserted = run_in_parallel(
        source.spark,
        {coll.name: partial(_replay_inserts, replay, coll) for coll in COLLECTIONS},
    )
    new_listings = inserted[LISTINGS.name].selectExpr("*", "request_id AS at")
    listings = build_history(source.rows(LISTINGS), new_listings)
    edits = admission.judge_payloads(
        source.requests(LISTINGS.name, "UPDATE"), LISTING_EDIT
    )
    listings = apply_listing_edits(
        listings, replay.edits(edits, listings, EDITABLE_FIELDS, "_id")
    )
    return {
        **{name: documents.drop("request_id") for name, documents in inserted.items()},
        LISTINGS.name: listings.select(*LISTINGS.names),
    }
