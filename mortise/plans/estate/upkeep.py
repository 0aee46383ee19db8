"""Apply listing changes and keep the listing indexes in sync in a single job."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mortise.operators import admission
from mortise.operators.joins import union_all
from mortise.operators.merge import get_latest_values, upsert
from mortise.operators.spatial import search_cells
from mortise.operators.text_search import search_index
from mortise.plans.estate import changes, places
from mortise.plans.estate.indexes import ListingIndex, location_index, text_index
from mortise.plans.estate.search import DEFAULT_SEARCH
from mortise.plans.layouts import fingerprint_settings
from mortise.schemas.estate import EDITABLE_FIELDS, LISTINGS
from mortise.schemas.requests import APP_REQUESTS
from mortise.sources.scratch import materialize
from mortise.sources.source import Source, open_folders
from mortise.sources.store import Store


@dataclass(frozen=True)
class _Stage:
    """A listings snapshot identified by ``origin``: stage ``before`` with full listings upserted.

    ``make_batch`` receives the previous stage's listings, or no arguments for the first stage.
    """

    store: Store
    origin: str
    make_batch: Callable[..., DataFrame]
    before: "_Stage | None" = None

    @cached_property
    def batch(self) -> DataFrame:
        return materialize(
            self.make_batch(self.before.listings()).select(*LISTINGS.names)
        )

    def listings(self) -> DataFrame:
        if self.store.is_stamped(LISTINGS.name, self.origin):
            return self.store.read(LISTINGS.name)
        if self.before is None:
            return self.make_batch()
        return upsert(self.before.listings(), self.batch, ["_id"])

    def publish(self) -> dict[str, DataFrame]:
        """Write the listings and refresh both indexes, skipping outputs that are up to date."""
        store = self.store
        if not store.is_stamped(LISTINGS.name, self.origin):
            store.write(LISTINGS.name, self.listings())
            store.stamp(LISTINGS.name, self.origin)
        indexes = {"text": text_index(store), "radius": location_index(store)}
        return store.side_by_side(
            {kind: partial(self._indexed, index) for kind, index in indexes.items()}
        )

    def _indexed(self, index: ListingIndex) -> DataFrame:
        # Update incrementally if possible: only an out-of-sync index needs a full digest comparison.
        if self.before and index.is_current(self.before.origin):
            index.update(self.batch.select("_id"), self.batch, self.origin)
        return index.follow(self.listings(), self.origin)


def _get_upserted_listings(source: Source, _: DataFrame) -> DataFrame:
    return changes.get_latest_upserts(changes.validate_upserts(source))


def _get_edited_listings(source: Source, listings: DataFrame) -> DataFrame:
    edits = admission.accepted(changes.validate_listing_edits(source))
    merged = changes.apply_listing_edits(
        listings, get_latest_values(edits, "_id", EDITABLE_FIELDS)
    )
    return merged.filter("n_edits IS NOT NULL")


def maintain_listing_indexes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    search: str = DEFAULT_SEARCH,
    longitude: float = places.DEFAULT_LONGITUDE,
    latitude: float = places.DEFAULT_LATITUDE,
    radius_m: float = places.DEFAULT_RADIUS_M,
) -> DataFrame:
    """Upsert and then edit the listings, keeping the text and location indexes in sync.

    Each stage (stored, upserted, edited) writes ``listings``, reindexes the changed listings, and
    writes the results of a text search and a radius search on the indexes to ``searches/<stage>``.
    A rerun on unchanged input skips completed work. Columns: ``stage, search, _id, title,
    price``, and ``score`` for text matches or ``distance_m`` for radius matches.
    """
    source, store = open_folders(spark, input_dir, output_dir)
    fingerprint = source.fingerprint([LISTINGS, APP_REQUESTS])
    stored = _Stage(
        store, source.fingerprint([LISTINGS]), partial(source.spread, LISTINGS)
    )
    upserted = _Stage(
        store,
        f"upserted-{fingerprint}",
        partial(_get_upserted_listings, source),
        stored,
    )
    edited = _Stage(
        store,
        f"upserted-edited-{fingerprint}",
        partial(_get_edited_listings, source),
        upserted,
    )
    stages = {"stored": stored, "upserted": upserted, "edited": edited}
    query_fingerprint = fingerprint_settings(
        fingerprint, search, longitude, latitude, radius_m
    )
    for stage in stages:
        if store.is_stamped(f"searches/{stage}", query_fingerprint):
            continue
        indexes = stages[stage].publish()
        matches = {
            "text": store.read(LISTINGS.name).join(
                search_index(indexes["text"], search), "_id"
            ),
            "radius": search_cells(indexes["radius"], longitude, latitude, radius_m),
        }
        results = union_all(
            df.withColumn("search", lit(kind)) for kind, df in matches.items()
        )
        columns = ("search", "_id", "title", "price", "score", "distance_m")
        store.write(
            f"searches/{stage}", results.select(lit(stage).alias("stage"), *columns)
        )
        store.stamp(f"searches/{stage}", query_fingerprint)
    # Another job may have overwritten the listings or an index since the last stage completed.
    edited.publish()
    return union_all(store.read(f"searches/{stage}") for stage in stages)
