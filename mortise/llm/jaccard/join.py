"""Jaccard similarity self-join for finding similar document pairs and near-duplicate clusters."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, floor

from mortise.llm.jaccard import allocation
from mortise.llm.jaccard.screen import count_shared_shingles, count_segments
from mortise.llm.jaccard.segments import SizeBands
from mortise.llm.jaccard.shingles import compute_fingerprints, build_shingle_sets
from mortise.llm.jaccard.verify import (
    max_candidate_size,
    plan_visits,
    verify_candidates,
)
from mortise.llm.marks import join_annotations, drop_rows_by_id
from mortise.llm.tasks import derive_columns
from mortise.operators.components import (
    EDGES_IN_MEMORY,
    connected_components,
    label_clusters,
)
from mortise.operators.joins import lookup
from mortise.operators.ordering import top_k_per_group, running_sum
from mortise.sources.scratch import (
    keeping_only_its_result,
    materialize,
    materialize_all,
    scratch_scope,
)

BLOCK_SHINGLES = 2**18

_EXTRA_WEIGHT_PER_SET = 64
# Number of blocks probed per posting list in the first pass, before components are known.
_INITIAL_BLOCKS = 4
_PROFILE_SCHEMA = (
    "fingerprint binary, size bigint, lowest bigint, n_segments bigint, "
    "needs_own bigint, needs_lower bigint"
)


def _pack_link_partitions(links: DataFrame) -> DataFrame:
    """Coalesce links into the fewest partitions that fit in memory, to reduce clustering passes."""
    return links.coalesce(links.count() // EDGES_IN_MEMORY + 1)


class _SelfJoin:
    """Groups identical shingle sets into equivalence classes and indexes those that may match."""

    def __init__(
        self, docs: DataFrame, width: int, threshold: float, block_shingles: int
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )
        docs = docs.toDF("id", "text").dropna(subset="id")
        self._docs = docs.selectExpr("bigint(id) AS id", "text")
        self._width = width
        self._block_weight = block_shingles
        self._bands = SizeBands(Fraction(threshold).limit_denominator(10**6))

        profiles = materialize(self._profile())
        n_segments, has_duplicate_ids = profiles.agg(
            expr("coalesce(sum(n_segments), 0)"), expr("count(*) > count(DISTINCT id)")
        ).first()
        if has_duplicate_ids:
            profiles = top_k_per_group(profiles, 1, ["id"], ["fingerprint"]).drop(
                "position"
            )
        class_ids = profiles.groupBy("fingerprint").agg(F.min("id").alias("first"))
        labeled = lookup(profiles, class_ids, "fingerprint")
        self.classes = materialize(
            labeled.withColumn("first", expr("if(size = 0, id, first)"))
        )

        candidates = materialize(self._contenders(n_segments))
        sets = self._read_sets(candidates)
        self._sets = materialize(
            sets.dropDuplicates(["id"]) if has_duplicate_ids else sets
        )
        members = materialize(self._place(candidates))
        self._probes, self._postings = self._index(members)
        self._probed = self._probes.join(members, "id").select(
            "id", "size", "reach", "weight", explode("probes").alias("key")
        )

    def _profile(self) -> DataFrame:
        width, bands = self._width, self._bands

        def compute_profiles(texts: pa.Array) -> list:
            sets = build_shingle_sets(texts, width)
            sizes = sets.lengths
            min_hashes = sets.reduce(np.minimum).view(np.int64)
            n_segments = bands.n_segments(sizes, own=True) + bands.n_segments(
                sizes, own=False
            )
            min_matches = [bands.least_equal(sizes, own) for own in (True, False)]
            return [
                compute_fingerprints(sets),
                sizes,
                min_hashes,
                n_segments,
                *min_matches,
            ]

        return derive_columns(self._docs, "text", compute_profiles, _PROFILE_SCHEMA)

    def _contenders(self, n_segments: int) -> DataFrame:
        """Return the classes with enough shared segments to be join candidates."""
        crowded_expr = (
            "common_own >= needs_own OR common_lower >= needs_lower AS crowded"
        )
        return (
            self.classes.filter("id = first")
            .join(
                count_segments(self._docs, self._width, self._bands, n_segments), "id"
            )
            .filter("shared_own >= needs_own OR shared_lower >= needs_lower")
            .selectExpr("id", "fingerprint AS wanted", "lowest", "size", crowded_expr)
        )

    def _read_sets(self, candidates: DataFrame) -> DataFrame:
        width = self._width

        def shingle_texts(texts: pa.Array) -> list[pa.Array]:
            sets = build_shingle_sets(texts, width)
            return [compute_fingerprints(sets), sets.to_binary()]

        texts = join_annotations(self._docs, candidates.select("id", "wanted"), "id")
        sets = derive_columns(
            texts, "text", shingle_texts, "fingerprint binary, shingles binary"
        )
        return sets.filter("fingerprint = wanted").select("id", "shingles")

    def _place(self, candidates: DataFrame) -> DataFrame:
        """Assign candidates with enough shared shingles to blocks, co-locating similar sets."""
        threshold = self._bands.threshold
        size = col("size")
        n_shared = col("n_shared")
        n_shingles = candidates.agg(F.sum(size)).first()[0] or 0
        members = (
            candidates.join(count_shared_shingles(self._sets, n_shingles), "id")
            .filter(n_shared * threshold.denominator >= size * threshold.numerator)
            .withColumn("reach", floor(max_candidate_size(size, n_shared, threshold)))
            .withColumn("weight", size + _EXTRA_WEIGHT_PER_SET)
        )
        cumulative = running_sum(
            materialize(members), "end", col("weight"), [], ["lowest", "id"]
        )
        block_expr = f"(end - weight) div {self._block_weight:d} AS block"
        return cumulative.selectExpr(
            "id", "size", "reach", "weight", "crowded", block_expr
        )

    def _index(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the members' probe keys and the postings that match at least one of them."""
        with scratch_scope(members.sparkSession) as outer_scope:
            sets = join_annotations(self._sets, members.select("id", "crowded"), "id")
            entries = materialize(allocation.find_shared_entries(sets, self._bands))
            probes = outer_scope.run(materialize, allocation.allocate_probes(entries))
            probe_keys = probes.select(explode("probes").alias("key")).distinct()
            postings = lookup(
                allocation.build_postings(entries), probe_keys, "key", "left_semi"
            )
            postings = postings.join(
                members.select("id", "block", "size", "reach"), "id"
            )
            return probes, outer_scope.run(materialize, postings)

    def _verify(
        self, visits: DataFrame, postings: DataFrame, spanning: bool
    ) -> DataFrame:
        limits = self._bands.threshold, self._block_weight
        return verify_candidates(
            self._sets, postings, self._probes, visits, *limits, spanning
        )

    def all_links(self) -> DataFrame:
        """Return all pairs of classes that meet the similarity threshold."""
        visits = plan_visits(self._probed, self._postings, ["key"])
        return self._verify(visits, self._postings, spanning=False).distinct()

    def spanning_links(self) -> DataFrame:
        """Return enough links to produce the same connected components as :meth:`all_links`.

        The first pass probes the leading blocks of each posting list, which connects most of a
        large component at a cost proportional to its size. The second pass probes the remaining
        blocks only where they could merge two different components.
        """
        blocks = self._postings.select("key", "block").distinct()
        ranked = top_k_per_group(blocks, _INITIAL_BLOCKS + 1, ["key"], ["block"])
        cutoffs = ranked.filter(f"position > {_INITIAL_BLOCKS}").selectExpr(
            "key", "block AS tail"
        )
        postings = lookup(self._postings, materialize(cutoffs), "key", "left")
        heads = postings.filter("tail IS NULL OR block < tail")
        head_links = self._verify(
            plan_visits(self._probed, heads, ["key"]), heads, spanning=True
        )
        links, tails = materialize_all(
            head_links.select("a", "b"), postings.filter("block >= tail")
        )
        if tails.isEmpty():
            return _pack_link_partitions(links)
        components = connected_components(_pack_link_partitions(links))
        tail_links = self._verify(
            self._visits_across_groups(tails, components), tails, spanning=True
        )
        return _pack_link_partitions(
            materialize(components.union(tail_links.select("a", "b")))
        )

    def _visits_across_groups(
        self, postings: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Plan the block visits that could merge different components.

        Sets in a posting list's largest component probe only the blocks where that list has
        entries from other components.
        """

        def with_component(df: DataFrame) -> DataFrame:
            joined = df.join(components.toDF("id", "group"), "id", "left")
            return joined.withColumn("group", coalesce("group", "id"))

        aggs = map(
            expr, ("count(*) AS count", "min(size) AS size", "max(reach) AS reach")
        )
        stats = materialize(
            with_component(postings).groupBy("key", "group", "block").agg(*aggs)
        )
        sizes = stats.groupBy("key", "group").agg(F.sum("count").alias("size"))
        largest = materialize(
            sizes.groupBy("key").agg(expr("max((size, `group`)).group AS main"))
        )
        posting_lists = lookup(stats, largest, "key").withColumn(
            "inside",
            expr("explode(if(`group` = main, array(false), array(false, true)))"),
        )
        probes = with_component(lookup(self._probed, largest, "key"))
        probes = probes.withColumn("inside", expr("`group` = main"))
        return plan_visits(probes, posting_lists, ["key", "inside"])


@keeping_only_its_result
def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(id, n_shingles, component_id, component_size)`` for every document.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. Each connected component is identified by its minimum document id. The
    result is exact, barring collisions between 64-bit shingle hashes.

    Null or blank texts have no shingles and no links. Rows with a null id are dropped. Duplicate
    ids produce a single row; if their texts differ, one is chosen deterministically.
    Other columns are ignored.
    """
    join = _SelfJoin(
        docs.select(id_column, text_column), width, threshold, block_shingles
    )
    components = label_clusters(
        join.classes.select("id", "first"), join.spanning_links()
    )
    result = join.classes.select("id", "size").join(components, "id")
    return result.toDF(id_column, "n_shingles", "component_id", "component_size")


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs linked by :func:`similarity_groups`, with exact duplicates collapsed.

    Documents with identical shingle sets form an equivalence class, identified by its minimum id.
    Returns the membership ``(id, class_id)`` and the links ``(class_a, class_b, similarity)``.
    """
    join = _SelfJoin(
        docs.select(id_column, text_column), width, threshold, block_shingles
    )
    links = join.all_links().selectExpr("a", "b", "n_common / n_either")
    membership = join.classes.select("id", "first").toDF(id_column, "class_id")
    return membership, links.toDF("class_a", "class_b", "similarity")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the minimum id in each :func:`similarity_groups` component, and rows with a null id."""
    groups = similarity_groups(
        docs, width, threshold, id_column=id_column, text_column=text_column
    )
    duplicate_ids = groups.filter(col(id_column) != col("component_id")).select(
        id_column
    )
    return drop_rows_by_id(docs, duplicate_ids, id_column)
