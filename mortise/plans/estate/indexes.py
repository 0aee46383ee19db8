"""Incrementally maintained text and location indexes for listings.

An index consists of a large clustered *base* table and a few delta *parts* holding listings that
have changed since. A listing's entries come from the latest part with a change marker for it. Each
batch appends a part and compacts earlier parts into it unless they are much larger. This keeps
both the part count and the rewrites per entry logarithmic. Parts are eventually compacted into a
new base.

A digest of each listing is also stored, so changes are detected regardless of their cause. An
index is stamped with the *origin* of its listings, such as a fingerprint of their files, and is
only valid for that origin.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct, to_json, xxhash64

from mortise.functions.stemming import english_terms
from mortise.functions.text import search_terms
from mortise.operators.curves import clustered_on_curve
from mortise.operators.joins import union_all
from mortise.operators.spatial import with_coordinates, with_grid_cells
from mortise.operators.text_search import build_postings
from mortise.schemas.estate import LISTINGS, SEARCHED_FIELDS
from mortise.sources import files
from mortise.sources.scratch import materialize, scratch_scope
from mortise.sources.store import JSON_OPTIONS, Store, clustered

ANALYSERS = {"plain": search_terms, "english": english_terms}
CELL_DEGREES = 0.0625
# Smaller parts add too little query overhead to justify rewriting the base.
BYTES_WORTH_MERGING = 2**26

_SIZE_RATIO = 2


def _drop_superseded_rows(df: DataFrame, delta: DataFrame) -> DataFrame:
    """Drop rows for listings that have a change marker in the newer ``delta``."""
    return df.join(delta.filter("_noted").select("_id"), "_id", "left_anti").select(
        *df.columns
    )


@dataclass(frozen=True)
class ListingIndex:
    """An index on listing ``columns``, built by ``entries`` and clustered by ``arrange``."""

    store: Store
    name: str
    columns: Sequence[str]
    entries: Callable[[DataFrame], DataFrame]
    arrange: Callable[[DataFrame], DataFrame]

    def build(self, listings: DataFrame, origin: str) -> DataFrame:
        """Rebuild the base from all listings, superseding any existing deltas."""
        df = listings.select(*self.columns)
        return self._write_base(partial(self.entries, df), self._digest(df), origin)

    def is_current(self, origin: str) -> bool:
        """Return whether the index, including its deltas, is up to date with ``origin``."""
        has_deltas = self.store.has(self.name) and self.store.has(self._changes())
        return self.store.is_stamped(
            self._changes() if has_deltas else self.name, origin
        )

    def follow(self, listings: DataFrame, origin: str) -> DataFrame:
        """Return the index of ``listings``, building or incrementally refreshing it as needed."""
        store = self.store
        if not (
            store.has(self.name)
            and store.is_stamped(self._digests, self._base_version())
        ):
            return self.build(listings, origin)
        if not self.is_current(origin):
            with scratch_scope(store.spark):
                stored_df = self._patched(store.read(self._digests), "_noted").toDF(
                    "_id", "_held"
                )
                joined_df = self._digest(listings).join(stored_df, "_id", "full")
                changed_ids = materialize(
                    joined_df.filter("NOT _digest <=> _held").select("_id")
                )
                self.update(
                    changed_ids, materialize(listings.join(changed_ids, "_id")), origin
                )
        return self.read()

    def update(self, changed_ids: DataFrame, listings: DataFrame, origin: str) -> None:
        """Append a delta replacing the entries for ``changed_ids`` with those of ``listings``."""
        store = self.store
        name = self._changes()
        df = listings.select(*self.columns)
        markers = changed_ids.join(self._digest(df), "_id", "left").withColumn(
            "_noted", lit(True)
        )
        delta = materialize(
            union_all([self.entries(df).withColumn("_noted", lit(False)), markers])
        )
        size_of = partial(files.size_in_bytes, store.spark)
        part_paths = self._parts()
        size = sum(size_of(unquote(path)) for path in delta.inputFiles())
        while part_paths and size_of(part_paths[-1]) <= _SIZE_RATIO * size:
            size += size_of(part_paths[-1])
            delta = materialize(
                _drop_superseded_rows(
                    store.spark.read.parquet(part_paths.pop()), delta
                ).unionByName(delta)
            )
        store.append(name, self.arrange(delta), part_paths)
        store.stamp(name, origin)
        if size >= max(
            size_of(store.location(self.name)) / _SIZE_RATIO, BYTES_WORTH_MERGING
        ):
            self._write_base(
                self.read, self._patched(store.read(self._digests), "_noted"), origin
            )

    def read(self) -> DataFrame:
        """Return the current entries. Filters are pushed down to both the base and the deltas."""
        return self._patched(self.store.read(self.name), "NOT _noted")

    def _patched(self, base: DataFrame, kind: str) -> DataFrame:
        for delta in map(self.store.spark.read.parquet, self._parts()):
            base = _drop_superseded_rows(base, delta).union(
                delta.filter(kind).select(*base.columns)
            )
        return base

    def _parts(self) -> list[str]:
        return (
            self.store.parts(self._changes()) if self.store.has(self._changes()) else []
        )

    def _write_base(
        self, entries: Callable[[], DataFrame], digests: DataFrame, origin: str
    ) -> DataFrame:
        store = self.store
        outputs = store.side_by_side(
            {
                "base": lambda: store.write(self.name, self.arrange(entries())),
                "digests": partial(store.write, self._digests, digests),
            }
        )
        store.stamp(self._digests, self._base_version())
        store.stamp(self.name, origin)
        return outputs["base"]

    def _digest(self, listings: DataFrame) -> DataFrame:
        content = to_json(struct(*self.columns), JSON_OPTIONS)
        return listings.select("_id", xxhash64(content).alias("_digest"))

    @property
    def _digests(self) -> str:
        return f"{self.name}_digests"

    def _changes(self) -> str:
        return f"{self.name}_changes/since-{self._base_version()}"

    def _base_version(self) -> str:
        return self.store.location(self.name).rpartition("/")[2]


def text_index(store: Store, analyser: str = "plain") -> ListingIndex:
    """Return an inverted index, clustered by term so searches skip most unrelated postings."""

    def materialize_postings(listings: DataFrame) -> DataFrame:
        # Clustering samples its input first, so materialize to avoid tokenizing twice.
        return materialize(
            build_postings(listings, SEARCHED_FIELDS, ANALYSERS[analyser])
        )

    name = "indexes/text" if analyser == "plain" else f"indexes/text_{analyser}"
    cluster_by_term = partial(clustered, sort_by=["term", "_id"])
    return ListingIndex(
        store, name, ["_id", *SEARCHED_FIELDS], materialize_postings, cluster_by_term
    )


def location_index(store: Store, cell_degrees: float | None = None) -> ListingIndex:
    """Return a grid index of full listings, clustered on a space-filling curve.

    This allows data skipping on both axes. The cell size defaults to that of the existing index.
    """
    name = "indexes/location"
    if cell_degrees is None:
        stored_row = (
            store.read(name).select("cell_degrees").first() if store.has(name) else None
        )
        (cell_degrees,) = stored_row or (CELL_DEGREES,)

    def assign_cells(listings: DataFrame) -> DataFrame:
        return with_grid_cells(with_coordinates(listings), cell_degrees)

    cluster_by_cell = partial(clustered_on_curve, x="cell_x", y="cell_y", unique="_id")
    return ListingIndex(store, name, LISTINGS.names, assign_cells, cluster_by_cell)
