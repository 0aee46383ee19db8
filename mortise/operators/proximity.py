"""Spatial operators on point data: radius join, k-nearest-neighbour join and clustering.

Points are bucketed into a grid of cubes and matched with an equi-join on the cube key. The grid
uses Earth-centred 3D coordinates, so the date line and the poles need no special handling. Cubes
are only used to prune candidate pairs by Euclidean distance; every result is based on the
great-circle distance between the two points.

Dense cubes are not compared point by point. Each is summarized by its bounding box and subdivided
only for the queries that the bounding box cannot resolve.

All inputs have ``longitude`` and ``latitude`` columns with valid, non-null degrees.
"""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    struct,
    when,
)

from mortise.functions.geo import EARTH_RADIUS_M, to_cartesian, haversine_distance_m
from mortise.operators.components import label_clusters
from mortise.operators.joins import lookup, union_all
from mortise.operators.ordering import top_k_per_group, rounded_for_ranking
from mortise.sources.scratch import keeping_only_its_result, materialize

# A cube with at most this many points is compared point by point. A radius join keeps most of its
# candidate pairs, so it can afford larger leaves.
LEAF_POINTS = 32
RADIUS_LEAF_POINTS = 1024

_AXES = ("x", "y", "z")
_CUBE_KEY = ["edge", "cube_x", "cube_y", "cube_z"]
_COORDINATE_COLUMNS = ["longitude", "latitude"]
_SPLIT_FACTOR = 4  # each subdivision divides a cube's edge by this power of two
_COINCIDENT_THRESHOLD_M = 1e-5  # points this close together are treated as coincident
_TOLERANCE_M = 1e-6  # far above the floating-point error of any distance here
_RANKING_DECIMALS = 3


def _chord_length_sql(arc_m: str) -> str:
    return (
        f"{2 * EARTH_RADIUS_M}D * sin(least({arc_m} / {2 * EARTH_RADIUS_M}D, pi() / 2))"
    )


def _length(component_template: str) -> str:
    """Build SQL for a Euclidean norm from a component template, where ``{0}`` is the axis."""
    return f"sqrt({' + '.join(f'pow({component_template.format(axis)}, 2)' for axis in _AXES)})"


_MIN_DISTANCE_TO_BOX = _length("greatest(held.min_{0} - {0}, {0} - held.max_{0}, 0)")
_MAX_DISTANCE_TO_BOX = _length("greatest({0} - held.min_{0}, held.max_{0} - {0})")
_BOX_DIAGONAL = _length("held.max_{0} - held.min_{0}")


def _with_xyz(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian(col("longitude"), col("latitude")))


def _distance_to(point_col: str) -> Column:
    return haversine_distance_m(
        *map(col, _COORDINATE_COLUMNS),
        *(col(f"{point_col}.{name}") for name in _COORDINATE_COLUMNS),
    )


def _assign_cubes(points: DataFrame, edge_lengths: Collection[float]) -> DataFrame:
    """Assign each point to a cube, producing one row for each of the ``edge_lengths``."""
    edge_length = explode(lit(sorted(edge_lengths)).cast("array<double>"))
    return points.withColumn("edge", edge_length).selectExpr(
        "*", *(f"floor({axis} / edge) AS cube_{axis}" for axis in _AXES)
    )


def _covering_cubes(centres: DataFrame) -> DataFrame:
    """Pair each centre with the cubes of size ``edge`` on the Earth's surface within ``reach``."""
    for axis in _AXES:
        index_range = (
            f"sequence(floor(({axis} - reach) / edge), floor(({axis} + reach) / edge))"
        )
        centres = centres.selectExpr("*", f"explode({index_range}) AS cube_{axis}")
    distance_to_cube = _length(
        "greatest(cube_{0} * edge - {0}, {0} - (cube_{0} + 1) * edge, 0)"
    )
    min_radius = _length("greatest(cube_{0}, -cube_{0} - 1) * edge")
    max_radius = _length("greatest(cube_{0} + 1, -cube_{0}) * edge")
    return centres.filter(
        f"{distance_to_cube} <= reach "
        f"AND {EARTH_RADIUS_M}D BETWEEN {min_radius} - {_TOLERANCE_M}D AND {max_radius} + {_TOLERANCE_M}D"
    )


def _summarize_cubes(
    targets: DataFrame, edge_lengths: Collection[float], by: Sequence[str]
) -> DataFrame:
    """Aggregate each cube into a point count, a bounding box and one sample point."""
    bounds = (
        f"{agg}({axis}) AS {agg}_{axis}" for axis in _AXES for agg in ("min", "max")
    )
    # Both coordinates must come from one point, so they are chosen by the same hash.
    sample = (
        f"min_by({name}, xxhash64(longitude, latitude)) AS {name}"
        for name in _COORDINATE_COLUMNS
    )
    summary = expr(f"struct(count(*) AS n, {', '.join([*bounds, *sample])}) AS held")
    return _assign_cubes(targets, edge_lengths).groupBy(*by, *_CUBE_KEY).agg(summary)


def _collect_cube_sizes(cubes: DataFrame) -> set[float]:
    """Collect the distinct cube sizes. They differ by powers of ``_SPLIT_FACTOR``, so are few."""
    return {row.edge for row in cubes.select("edge").distinct().collect()}


def _subdivide_cubes(
    pairs: DataFrame,
    targets: DataFrame,
    child_lengths: Collection[float],
    by: Sequence[str],
) -> DataFrame:
    """Replace each pair's cube with its non-empty child cubes, sized by ``child_lengths``."""
    child_cubes = _summarize_cubes(targets, child_lengths, by).selectExpr(
        *by,
        f"edge * {_SPLIT_FACTOR} AS edge",
        *(f"floor(cube_{axis} / {_SPLIT_FACTOR}) AS cube_{axis}" for axis in _AXES),
        f"struct({', '.join(_CUBE_KEY)}, held) AS part",
    )
    subdivided = lookup(pairs.drop("held"), child_cubes, [*by, *_CUBE_KEY])
    return subdivided.drop(*_CUBE_KEY).select("*", "part.*").drop("part")


def _find_candidate_pairs(
    queries: DataFrame,
    targets: DataFrame,
    edge_lengths: set[float],
    leaf_size: int,
    by: Sequence[str] = (),
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Find candidate targets by iteratively subdividing the covering cubes of ``queries``.

    Returns the query's columns, the struct ``target`` and ``distance_m``. At each level ``narrow``
    receives the query-cube pairs within range, with the cube's summary in ``held``, and prunes
    those that cannot affect the result. Without it, pairs that have reached a leaf cube leave the
    loop immediately, and only the remaining pairs are materialized again.
    """
    is_dense = expr(
        f"held.n > {leaf_size} AND {_BOX_DIAGONAL} > {_COINCIDENT_THRESHOLD_M}D"
    )
    pairs = lookup(
        queries, _summarize_cubes(targets, edge_lengths, by), [*by, *_CUBE_KEY]
    )
    leaf_pairs_by_level = []
    while True:
        pairs = pairs.filter(f"{_MIN_DISTANCE_TO_BOX} <= reach")
        pairs = materialize(narrow(pairs) if narrow else pairs)
        child_lengths = {
            length / _SPLIT_FACTOR
            for length in _collect_cube_sizes(pairs.filter(is_dense))
        }
        if not child_lengths:
            break
        leaf_pairs = pairs.filter(~is_dense)
        pairs, edge_lengths = (
            _subdivide_cubes(pairs.filter(is_dense), targets, child_lengths, by),
            edge_lengths | child_lengths,
        )
        if narrow:
            pairs = leaf_pairs.unionByName(pairs)
        else:
            leaf_pairs_by_level.append(leaf_pairs)

    pairs = union_all([*leaf_pairs_by_level, pairs])
    target = struct(*(name for name in targets.columns if name not in (*_AXES, *by)))
    indexed_targets = _assign_cubes(targets, edge_lengths).select(
        *by, *_CUBE_KEY, target.alias("target")
    )
    return pairs.join(indexed_targets, [*by, *_CUBE_KEY]).withColumn(
        "distance_m", _distance_to("target")
    )


def radius_join(centres: DataFrame, points: DataFrame) -> DataFrame:
    """Join each centre to every point within its ``radius_m``, inclusive.

    Returns the centre's columns, the point as the struct ``target``, and ``distance_m``. The
    initial cube size is close to each centre's radius, so a few dozen cubes cover it at any scale.
    Dense clusters just outside the radius are pruned without comparing their points.
    """
    reach_sql = f"{_chord_length_sql('radius_m')} + {_TOLERANCE_M}D"
    edge_sql = (
        f"pow({_SPLIT_FACTOR}, ceil(log({_SPLIT_FACTOR}, greatest(reach / 2, 1))))"
    )
    queries = materialize(
        _with_xyz(centres).selectExpr(
            "*", f"{reach_sql} AS reach", f"{edge_sql} AS edge"
        )
    )
    candidates = _find_candidate_pairs(
        _covering_cubes(queries),
        _with_xyz(points),
        _collect_cube_sizes(queries),
        RADIUS_LEAF_POINTS,
    )
    return candidates.filter("distance_m <= radius_m").select(
        *centres.columns, "target", "distance_m"
    )


def _normalize_pole_longitude(points: DataFrame) -> DataFrame:
    """Set the longitude to 0 at the poles, where all longitudes are equivalent."""
    return points.withColumn("longitude", expr("IF(abs(latitude) = 90, 0, longitude)"))


@keeping_only_its_result
def nearest_join(
    probes: DataFrame,
    targets: DataFrame,
    k: int,
    radius_m: float,
    by: Sequence[str],
    key: str,
) -> DataFrame:
    """Join each probe to the ``k`` nearest targets within ``radius_m`` that match it on ``by``.

    Returns the probe's columns, ``position``, the struct ``target`` and ``distance_m``. Distances
    are compared to the millimetre, and ties are broken by the lowest target ``key``.

    Probes are deduplicated by location, and only the first ``k`` targets at each location are
    candidates. A cube is pruned as soon as ``k`` targets are guaranteed to be nearer.
    """
    location_key = [*by, *_COORDINATE_COLUMNS]
    probes = _normalize_pole_longitude(probes)
    targets = top_k_per_group(
        _normalize_pole_longitude(targets), k, location_key, [key]
    ).drop("position")
    targets = materialize(_with_xyz(targets))
    edge_length = 2.0 ** math.ceil(math.log2(max(radius_m / 2, 1)))
    queries = _with_xyz(probes.select(*location_key).distinct()).selectExpr(
        "*",
        f"{_chord_length_sql(f'{radius_m}D')} + {_TOLERANCE_M}D AS reach",
        f"{edge_length}D AS edge",
    )

    def prune_distant_cubes(pairs: DataFrame) -> DataFrame:
        query_window = Window.partitionBy(*location_key)
        has_k_targets = F.sum("held.n").over(query_window.orderBy("farthest")) >= k
        tie_margin_m = 10.0**-_RANKING_DECIMALS + _TOLERANCE_M
        return (
            pairs.withColumn("farthest", expr(_MAX_DISTANCE_TO_BOX))
            .withColumn("sure", when(has_k_targets, col("farthest") + tie_margin_m))
            .withColumn("reach", F.min(least("sure", "reach")).over(query_window))
            .filter(f"{_MIN_DISTANCE_TO_BOX} <= reach")
            .drop("farthest", "sure")
        )

    candidates = _find_candidate_pairs(
        _covering_cubes(queries),
        targets,
        {edge_length},
        LEAF_POINTS,
        by,
        prune_distant_cubes,
    )
    nearest_first = [
        rounded_for_ranking("distance_m", _RANKING_DECIMALS),
        f"target.{key}",
    ]
    in_range = candidates.filter(col("distance_m") <= radius_m).select(
        *location_key, "target", "distance_m"
    )
    nearest = top_k_per_group(in_range, k, location_key, nearest_first)
    return lookup(probes, nearest, location_key).select(
        *probes.columns, "position", "target", "distance_m"
    )


@keeping_only_its_result
def cluster_points(points: DataFrame, key: str, distance_m: float) -> DataFrame:
    """Cluster points by single linkage, connecting any two at most ``distance_m`` apart.

    Returns ``(id, cluster_id, cluster_size)``, where ``id`` is the point's ``key``.

    Cubes are small enough that all points in a cube are neighbours, so cubes are linked instead of
    points. One pair of neighbours is sufficient to link two cubes (after Gan and Tao, 2015).
    """
    if distance_m < 0.001:
        raise ValueError("distance_m must be at least a millimetre")
    chord_length = (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )
    edge_length = (chord_length - _TOLERANCE_M) / math.sqrt(len(_AXES))
    cube_id = concat_ws(" ", *_CUBE_KEY[1:])

    def with_cube_id(df: DataFrame) -> DataFrame:
        return (
            _assign_cubes(df, [edge_length])
            .withColumn("home", cube_id)
            .drop(*_CUBE_KEY[1:])
        )

    points = _normalize_pole_longitude(points.select(key, *_COORDINATE_COLUMNS))
    locations = materialize(_with_xyz(points.select(*_COORDINATE_COLUMNS).distinct()))
    queries = _covering_cubes(
        with_cube_id(locations).withColumn("reach", lit(chord_length + _TOLERANCE_M))
    )
    queries = queries.withColumn("away", cube_id).filter("home < away")

    def prune_redundant_pairs(pairs: DataFrame) -> DataFrame:
        link_key = ["home", "away"]
        in_range = pairs.filter(_distance_to("held") <= distance_m)
        confirmed = top_k_per_group(
            in_range, 1, link_key, [*_COORDINATE_COLUMNS, *_CUBE_KEY]
        ).drop("position")
        unconfirmed = lookup(pairs, confirmed.select(*link_key), link_key, "left_anti")
        return union_all([confirmed, unconfirmed])

    candidates = _find_candidate_pairs(
        queries, locations, {edge_length}, LEAF_POINTS, narrow=prune_redundant_pairs
    )
    links = candidates.filter(col("distance_m") <= distance_m).select("home", "away")
    return label_clusters(with_cube_id(_with_xyz(points)).select(key, "home"), links)
