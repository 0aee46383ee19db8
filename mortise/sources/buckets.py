"""Co-bucketed parent and child tables that can be joined without a shuffle."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mortise.operators.joins import lookup
from mortise.sources.catalog import read_bucketed, write_bucketed
from mortise.sources.scratch import materialize
from mortise.sources.store import Store

MAX_CHILDREN = 100_000

_JOIN_SIDES = ("parents", "children")


@dataclass(frozen=True)
class Family:
    """Parent and child tables under ``name``, both hash-bucketed by ``key`` into ``n_buckets``.

    Joins and aggregations on the key run per bucket. A bucket cannot be split across tasks, so
    hot keys (those with more than ``max_children`` child rows) are stored in a separate,
    unbucketed pair of tables, which Spark can shuffle and split as usual.
    """

    store: Store
    name: str
    key: str
    n_buckets: int
    max_children: int = MAX_CHILDREN

    def is_written(self, origin: str) -> bool:
        """Return whether the tables were written from ``origin`` with this bucket layout."""
        return all(
            self.store.is_stamped(name, self._stamp(origin)) for name in self._tables()
        )

    def write(self, parents: DataFrame, children: DataFrame, origin: str) -> None:
        """Overwrite the parent and child tables, dropping rows with a null join key."""
        store, key = self.store, self.key
        child_counts = children.dropna(subset=key).groupBy(key).count()
        hot_keys = materialize(
            child_counts.filter(col("count") > self.max_children).select(key)
        )
        join_sides = [df.dropna(subset=key) for df in (parents, children)]
        splits = [
            lookup(df, hot_keys, key, how)
            for how in ("anti", "semi")
            for df in join_sides
        ]
        write_buckets = partial(
            write_bucketed, store, key=key, n_buckets=self.n_buckets
        )
        writes = zip(
            self._tables(),
            [write_buckets, write_buckets, store.write, store.write],
            splits,
        )
        store.side_by_side(
            {name: partial(write, name, df) for name, write, df in writes}
        )
        for name in self._tables():
            store.stamp(name, self._stamp(origin))

    def pairs(self) -> list[tuple[DataFrame, DataFrame]]:
        """Return the bucketed ``(parents, children)`` pair, plus the hot-key pair if non-empty.

        The pairs have disjoint keys, so callers can run per-key work on each and union the results.
        """
        names = self._tables()
        bucketed = (
            read_bucketed(self.store, name, self.key, self.n_buckets)
            for name in names[:2]
        )
        hot_parents, hot_children = map(self.store.read, names[2:])
        return [tuple(bucketed)] + (
            [] if hot_children.isEmpty() else [(hot_parents, hot_children)]
        )

    def _tables(self) -> list[str]:
        return [
            f"{self.name}/{prefix}{side}"
            for prefix in ("", "crowded_")
            for side in _JOIN_SIDES
        ]

    def _stamp(self, origin: str) -> str:
        return f"{origin}-{self.key}-{self.n_buckets}-{self.max_children}"
