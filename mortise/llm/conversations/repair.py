"""Find, apply and report the minimum-cost edits that repair each conversation."""

import hashlib
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    lit,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mortise.llm.conversations import agenda
from mortise.llm.conversations.agenda import EditPath
from mortise.llm.conversations.parts import FAULTS, TRUNCATED, split_conversations
from mortise.llm.tasks import Batches, map_batches, ship_library
from mortise.sources.scratch import materialize

PART_BYTES = 2**20
SPANS_PER_AGENDA = 256

_EDIT_PATHS_DDL = "array<struct<audit: string, cost: bigint, entry: int, exit: int>>"
_EDIT_PATH_ARROW_TYPE = pa.struct(
    zip(EditPath._fields, (pa.string(), pa.int64(), pa.int32(), pa.int32()))
)

_ROLE_INITIAL_SQL = (
    f"coalesce(regexp_substr(t.role, '^[{agenda.ROLES}]'), '{agenda.OTHER}')"
)
_TURN_SYMBOLS_SQL = f"""concat(array_join(transform(turns, t -> CASE
    WHEN t.fault IS NULL THEN {_ROLE_INITIAL_SQL}
    WHEN t.fault = '{TRUNCATED}' THEN upper({_ROLE_INITIAL_SQL})
    ELSE '{agenda.UNUSABLE}'
END), ''), IF(is_last, '{agenda.END}', ''))"""

# A turn's edits are any preceding inserts plus its own edit. Roles set by an edit stay null here.
_APPLY_EDITS_SQL = f"""flatten(zip_with(
    regexp_extract_all(way.audit, '{agenda.INSERT}*.', 0), turns, (edits, t) -> transform(
        regexp_extract_all(edits, '[^{agenda.DELETE}]', 0), edit -> struct(
            IF(edit = '{agenda.KEEP}', t.role, NULL) AS role,
            IF(edit = '{agenda.INSERT}', '', t.text) AS text))))"""
_FILL_ROLES_SQL = f"""transform(messages, (m, i) -> struct(coalesce(m.role, IF(
    (i % 2 = 1) = (way.entry = {agenda.ASKED} OR left(messages[0].role, 1) <=> 's'),
    'user', 'assistant')) AS role, m.text))"""


def _find_paths_through_rows(rows: pa.Array, from_start: pa.Array) -> pa.Array:
    paths = map(
        cache(agenda.ways_through_rows), rows.to_pylist(), from_start.to_pylist()
    )
    return pa.array(paths, pa.list_(_EDIT_PATH_ARROW_TYPE))


def _find_paths_through_spans(runs: pa.Array, from_start: pa.Array) -> pa.Array:
    spans = (
        [[EditPath(**path) for path in paths] for paths in run.as_py()] for run in runs
    )
    return pa.array(
        map(agenda.ways_through_spans, spans, from_start.to_pylist()),
        pa.list_(_EDIT_PATH_ARROW_TYPE),
    )


def _select_edit_paths(spans: DataFrame) -> DataFrame:
    """Add ``way`` to each ``(id, part, ways)`` row: the path used by its conversation's repair.

    The parts of a long conversation are merged recursively in runs of bounded length until one
    run covers the conversation. The selected paths are then propagated back down to the parts.
    """
    spans = materialize(spans)
    is_complete = expr(f"part = 0 AND ways.exit[0] = {agenda.DONE}")
    ranked = spans.filter(is_complete).withColumn("rank", lit(0))
    partial = spans.filter(~is_complete)
    if not partial.isEmpty():
        without_audit = transform(
            "ways", lambda path: path.withField("audit", lit(""))
        ).alias("ways")
        runs = partial.groupBy("id", expr(f"part div {SPANS_PER_AGENDA} AS part")).agg(
            sort_array(collect_list(struct("part", without_audit)))["ways"].alias(
                "ways"
            )
        )
        merged_paths = arrow_udf(_find_paths_through_spans, _EDIT_PATHS_DDL)(
            "ways", expr("part = 0")
        )
        ranks = (
            _select_edit_paths(runs.withColumn("ways", merged_paths))
            .select("id", "part", posexplode(split("way.audit", "")))
            .selectExpr(
                "id",
                f"part * {SPANS_PER_AGENDA} + pos AS part",
                f"ascii(col) - {agenda.FIRST_RANK} AS rank",
            )
        )
        ranked = ranked.unionByName(partial.join(ranks, ["id", "part"]))
    return ranked.withColumn("way", expr("ways[rank]"))


def repair_conversations(
    turns: DataFrame, *, id_column: str = "conv_id", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair conversations given as rows of ``id_column``, ``turn``, ``role`` and ``text``.

    A turn's fault is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (same
    role and text as an earlier turn) and ``truncated`` (does not end in one of ``.!?``). Roles are
    identified by their initial. A turn can be kept (K, cost 0), assigned the expected role (R, 2)
    or deleted (D, 3), and an empty turn can be inserted (I, 2). Blank and duplicate turns must be
    deleted, and retaining a truncated turn costs 1. Ties between minimum-cost repairs go to the
    one whose ``audit``, the sequence of edit codes, sorts first.

    Returns ``(conv_id, part, is_last, turns, audit, cost, messages)``, where ``turns`` holds the
    input rows with their ``fault`` and ``messages`` holds the repaired ``(role, text)`` pairs. A
    conversation larger than ``part_bytes`` is split into consecutive parts, and its repair is
    still globally optimal.

    Rows are ordered by turn (nulls first), then by role and text. A null role or text is treated
    as empty, and a repeated row as a duplicate. Rows with a null id are dropped, and other columns
    are ignored.
    """
    rows = turns.select(id_column, "turn", "role", "text").toDF(
        "id", "turn", "role", "text"
    )
    parts = split_conversations(
        rows.dropna(subset="id").fillna("", ["role", "text"]), part_bytes
    )
    ship_library(turns.sparkSession)
    paths = arrow_udf(_find_paths_through_rows, _EDIT_PATHS_DDL)(
        expr(_TURN_SYMBOLS_SQL), expr("part = 0")
    )
    return (
        _select_edit_paths(parts.withColumn("ways", paths))
        .withColumn("messages", expr(_APPLY_EDITS_SQL))
        .withColumn("messages", expr(_FILL_ROLES_SQL))
        .selectExpr(
            "id AS conv_id",
            "part",
            "is_last",
            "turns",
            "way.audit",
            "way.cost",
            "messages",
        )
    )


def _format_transcript() -> Column:
    return expr(
        r"array_join(transform(messages, m -> concat(m.role, ':', m.text)), '\n')"
    )


def _compute_incremental_digests(parts: DataFrame) -> DataFrame:
    """Hash each conversation's parts in order, batch by batch, since SHA-256 is sequential."""
    texts = parts.select(
        "conv_id", "part", _format_transcript().cast("binary").alias("text")
    )
    schema = texts.select("conv_id").schema.add("streamed", "string")

    def hash_conversations(batches: Batches) -> Batches:
        rows = (
            row for batch in batches for row in zip(batch["conv_id"], batch["text"])
        )
        for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for index, text in enumerate(
                filter(None, (text.as_py() for _, text in conv_rows))
            ):
                digest.update(b"\n" + text if index else text)
            yield pa.record_batch(
                [pa.repeat(conv_id, 1), [digest.hexdigest()]], schema.names
            )

    sorted_texts = texts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_batches(sorted_texts, hash_conversations, schema)


def repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize the output of :func:`repair_conversations`, with one row per conversation.

    Returns ``conv_id``; the count of turn numbers missing between the first and last (``gaps``);
    the counts of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` adjacent role
    pairs; ``cost`` and ``audit``; and ``repaired_sha256``, the digest of the ``role:text`` lines.
    """
    is_single_part = expr("part = 0 AND is_last")
    part_stats = repaired.selectExpr(
        "*",
        "array_compact(turns.turn) AS numbers",
        f"array_join(transform(turns, t -> {_ROLE_INITIAL_SQL}), '') AS initials",
        *(
            f"size(filter(turns.fault, f -> f = '{fault}')) AS {fault}"
            for fault in FAULTS
        ),
    ).withColumn("digest", when(is_single_part, sha2(_format_transcript(), 256)))
    part_stats = materialize(part_stats.drop("turns", "messages"))
    previous_parts = part_stats.filter("NOT is_last").selectExpr(
        "conv_id",
        "part + 1 AS part",
        "array_max(numbers) AS number",
        "right(initials, 1) AS role",
    )
    n_distinct_sql = "sum(size(array_except(numbers, array(number))))"
    n_expected_sql = (
        "CAST(max(array_max(numbers)) AS decimal(20)) - min(array_min(numbers)) + 1"
    )
    n_illegal_sql = "regexp_count(concat_ws('', role, initials), '(?!su|ua|au).(?=.)')"
    totals = (
        part_stats.join(previous_parts, ["conv_id", "part"], "left")
        .groupBy("conv_id")
        .agg(
            expr(
                f"try_cast(coalesce({n_expected_sql} - {n_distinct_sql}, 0) AS bigint) AS gaps"
            ),
            *(F.sum(fault).alias(fault) for fault in FAULTS),
            expr(f"sum({n_illegal_sql}) AS illegal"),
            F.sum("cost").alias("cost"),
            expr(
                "array_join(sort_array(collect_list((part, audit))).audit, '') AS audit"
            ),
            F.max("digest").alias("digest"),
        )
    )
    return (
        totals.join(
            _compute_incremental_digests(repaired.filter(~is_single_part)),
            "conv_id",
            "left",
        )
        .withColumn("repaired_sha256", coalesce("digest", "streamed"))
        .drop("digest", "streamed")
    )
