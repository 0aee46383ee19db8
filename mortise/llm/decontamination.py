"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Both sides are tokenized into literal and template sequences (:mod:`mortise.llm.templates`), and
windows of both sequences are joined on their hashes. Literal matches always count. Template
windows that place an item at the same offset in a document form an *alignment*. An alignment is
valid if its slot substitutions are consistent, as in a question reused with new values: each name
or unit has a single replacement throughout, no two names map to the same one, and numbers that
were equal mostly remain equal.

Items with the same template form a *family*, which is joined once regardless of its size.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from mortise.llm.marks import drop_rows_by_id
from mortise.llm.ragged import Ragged, hash_windows
from mortise.llm.tasks import Batches, derive_columns, map_batches, slice_batches
from mortise.llm.templates import (
    HashFilter,
    TokenKind,
    SymbolSequences,
    hash_plain_words,
    build_literal_and_template_sequences,
)
from mortise.operators.joins import lookup
from mortise.sources.scratch import materialize

WINDOW_TOKENS = 8

_NUMBERS_PER_CONFLICT = 4
_FILTER_BITS = 2**26
_WINDOW_SCHEMA = (
    "id bigint, form bigint, literal boolean, n_tokens bigint, position bigint, key bigint, "
    "bounds array<int>, values array<bigint>, kinds array<tinyint>"
)

# Takes the window keys, the window width and the sequence lengths; returns a boolean mask.
_WindowSelector = Callable[[np.ndarray, int, np.ndarray], np.ndarray]


def _build_hash_filter(hashes: DataFrame) -> HashFilter:
    """Build a membership test for a hash column. Its fixed-size bitmap allows false positives."""
    bits = hashes.select(hashes[0].bitwiseAND(_FILTER_BITS - 1).alias("bit"))
    words = bits.groupBy(expr("bit div 64")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    word_indices, word_values = (
        column.to_numpy() for column in words.toArrow().columns
    )
    bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
    bitmap[word_indices] = word_values
    broadcast_bitmap = hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def might_contain(values: np.ndarray) -> np.ndarray:
        bit = values.view(np.int64) & (_FILTER_BITS - 1)
        return (
            broadcast_bitmap.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1
        ).view(bool)

    return might_contain


def _chosen(
    texts: pa.RecordBatch,
    sequences: SymbolSequences,
    width: int,
    selector: _WindowSelector,
) -> pa.RecordBatch:
    symbols = sequences.symbols
    keys = hash_windows(symbols.values, width) + np.uint64(sequences.literal)
    starts = np.flatnonzero(selector(keys, width, symbols.lengths))
    starts = starts[symbols.owner_of(starts) == symbols.owner_of(starts + width - 1)]
    indices = starts[:, None] + np.arange(width)
    if not sequences.literal:
        # A window containing only slots would match any run of numbers or names.
        indices = indices[(sequences.kinds[indices] == TokenKind.WORD).any(axis=1)]
    starts = indices[:, 0]
    rows = symbols.owner_of(indices[:, 0])
    bounds = np.column_stack(
        [sequences.firsts[indices], sequences.lasts[indices[:, -1]] + 1]
    )
    bounds -= sequences.text_starts[rows, None]

    def to_list_array(matrix: np.ndarray, dtype: type) -> pa.Array:
        return Ragged(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        ).to_lists(dtype)

    return pa.record_batch(
        {
            "id": texts["id"].take(rows),
            "form": texts["form"].take(rows),
            "literal": np.full(len(rows), sequences.literal),
            "n_tokens": np.diff(sequences.text_starts)[rows],
            "position": starts - symbols.offsets[rows],
            "key": keys[starts].view(np.int64),
            "bounds": to_list_array(bounds, np.int32),
            "values": to_list_array(sequences.values[indices], np.int64),
            "kinds": to_list_array(sequences.kinds[indices], np.int8),
        }
    )


def _extract_windows(
    texts: DataFrame,
    known: HashFilter,
    widths: Sequence[int],
    selector: _WindowSelector,
) -> DataFrame:
    """Return the selected windows of ``(id, form, text)``. ``form`` distinguishes an id's texts."""

    def generate_windows(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            for sequences in build_literal_and_template_sequences(batch["text"], known):
                yield from (
                    _chosen(batch, sequences, width, selector) for width in widths
                )

    return map_batches(texts, generate_windows, _WINDOW_SCHEMA)


def _build_vocabulary_filter(items: DataFrame) -> HashFilter:
    def hash_words(texts: pa.Array) -> list[pa.Array]:
        return [hash_plain_words(texts).to_lists(np.int64)]

    word_hashes = derive_columns(
        items.select("text"), "text", hash_words, "words array<bigint>"
    )
    return _build_hash_filter(word_hashes.select(explode("words")))


def _group_item_families(
    items: DataFrame, known: HashFilter
) -> tuple[DataFrame, DataFrame]:
    """Return the families as ``(family, item_id, n_items)``, and their distinct windows.

    Each item is also tokenized in lower case, where fewer words are classified as names.
    """

    def select_by_width(
        keys: np.ndarray, width: int, lengths: np.ndarray
    ) -> np.ndarray:
        return np.repeat(np.minimum(lengths, WINDOW_TOKENS) == width, lengths)[
            : len(keys)
        ]

    items = items.withColumn("id", xxhash64("text"))
    forms = items.selectExpr(
        "id", "stack(2, 0L, text, 1L, lower(text)) AS (form, text)"
    ).distinct()
    windows = materialize(
        _extract_windows(forms, known, range(1, WINDOW_TOKENS + 1), select_by_width)
    )
    repeat_pattern_sql = "transform(values, value -> array_position(values, value))"
    template_hash_sql = f"bit_xor(xxhash64(form, n_tokens, key, bounds, {repeat_pattern_sql})) FILTER (WHERE NOT literal)"
    members = materialize(
        windows.groupBy("id").agg(expr(f"coalesce({template_hash_sql}, id) AS family"))
    )

    aggregates = expr("min((item_id, id)) AS first"), expr("count(*) AS n_items")
    families = materialize(items.join(members, "id").groupBy("family").agg(*aggregates))
    # A family's template uses the slots of its first item.
    templates = windows.filter("NOT literal").join(
        families.select("family", "first.id"), "id"
    )
    literals = windows.filter("literal").join(members, "id").withColumn("form", lit(0))
    literals = literals.withColumn("kinds", lit(None))
    family_windows = materialize(templates.unionByName(literals).drop("id").distinct())
    return families.select("family", "first.item_id", "n_items"), family_windows


def _find_valid_alignments(
    matches: DataFrame, min_kept_tokens: int, max_changed_share: float
) -> DataFrame:
    """Return each valid alignment's item positions (``places``) and ``changed`` slot count."""
    alignment_keys = ["id", "family", "n_tokens", "forms", "shift"]
    token_fields = (
        "'first', bounds[i], 'last', bounds[i + 1] - 1, "
        "'kind', kinds[i], 'old', old, 'new', found[i]"
    )
    tokens = matches.selectExpr(
        *alignment_keys,
        f"inline(transform(values, (old, i) -> named_struct({token_fields})))",
    )
    # A name at either end of the item may have merged with an adjacent name in the document.
    is_name = f"(kind = {TokenKind.NAME:d} AND first > 0 AND last < n_tokens - 1)"
    is_number, is_unit = (
        f"kind = {kind:d}" for kind in (TokenKind.NUMBER, TokenKind.UNIT)
    )

    def count_conflicts(side: str, slot_filter: str) -> str:
        n_pairs, n_values = (
            f"size(collect_set(if({slot_filter}, {v}, NULL)))"
            for v in ("xxhash64(old, new)", side)
        )
        return f"({n_pairs} - {n_values})"

    is_consistent = (
        f"{count_conflicts('old', f'{is_name} OR {is_unit}')} + {count_conflicts('new', is_name)} = 0 AND "
        f"{count_conflicts('old', is_number)} * {_NUMBERS_PER_CONFLICT} <= count_if({is_number})"
    )
    n_changed = count_if(expr("old <> new"))
    n_kept = count_if(expr("old = new"))
    meets_thresholds = (n_kept >= min_kept_tokens) & (
        n_changed <= max_changed_share * count("*")
    )
    return (
        tokens.distinct()
        .groupBy(*alignment_keys)
        .agg(
            (expr(is_consistent) & meets_thresholds).alias("counts"),
            expr("flatten(collect_list(sequence(first, last))) AS places"),
            n_changed.alias("changed"),
        )
        .filter("counts")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_tokens: int = 13,
    min_share: float = 0.6,
    min_kept_tokens: int = 4,
    max_changed_share: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``(id, item_id, matched_tokens, item_tokens, changed_slots, n_items)`` for every leak.

    ``benchmark`` has ``item_id`` and ``text``. A document leaks an item if it matches at least
    ``min_tokens`` of the item's tokens, or ``min_share`` of them, in windows of ``WINDOW_TOKENS``.
    Any item shorter than a window must match in full. A passage with different slot values matches
    if it keeps at least ``min_kept_tokens`` and changes at most ``max_changed_share`` of its
    tokens. Case, punctuation and whitespace are ignored, and texts are searched in full. All
    ``n_items`` of a family are reported together, in one row under their lowest id.

    Null and empty texts never match, and documents with a null id are skipped. Items with a null
    id are reported under null. Duplicate rows count once, and other columns are ignored.
    """
    items = benchmark.selectExpr("bigint(item_id)", "text").distinct()
    vocabulary_filter = _build_vocabulary_filter(items)
    families, family_windows = _group_item_families(items, vocabulary_filter)
    widths = [
        width for (width,) in family_windows.select(size("values")).distinct().collect()
    ]
    may_match = _build_hash_filter(family_windows.select("key"))

    texts = docs.select(id_column, text_column).toDF("id", "text").dropna(subset="id")
    texts = texts.selectExpr("bigint(id) AS id", "xxhash64(text) AS form", "text")
    doc_windows = _extract_windows(
        texts, vocabulary_filter, widths, lambda keys, *_: may_match(keys)
    ).selectExpr(
        "id",
        "key",
        "form AS own_form",
        "position AS own_position",
        "IF(literal, NULL, values) AS found",
    )
    matches = lookup(materialize(doc_windows), family_windows, "key").withColumns(
        {"forms": struct("own_form", "form"), "shift": expr("own_position - position")}
    )
    literal_matches = matches.filter("literal").withColumn(
        "places", expr("sequence(bounds[0], array_max(bounds) - 1)")
    )
    alignments = _find_valid_alignments(
        matches.filter("NOT literal"), min_kept_tokens, max_changed_share
    )
    leaks = (
        literal_matches.unionByName(alignments, allowMissingColumns=True)
        .withColumn("place", explode("places"))
        .groupBy("id", "family")
        .agg(
            expr("bigint(size(collect_set(place))) AS matched_tokens"),
            expr("size(collect_set(IF(literal, place, NULL))) AS copied_tokens"),
            F.min("n_tokens").alias("item_tokens"),
            F.max("changed").alias("changed"),
        )
        .filter(
            col("matched_tokens")
            >= least(lit(min_tokens), col("item_tokens") * min_share)
        )
    )
    changed_slots = expr(
        "IF(copied_tokens = matched_tokens, 0, changed) AS changed_slots"
    )
    return lookup(leaks, families, "family").select(
        col("id").alias(id_column),
        "item_id",
        "matched_tokens",
        "item_tokens",
        changed_slots,
        "n_items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows whose id is flagged by :func:`find_contamination`, preserving all columns."""
    leaks = find_contamination(
        docs, benchmark, id_column=id_column, text_column=text_column
    )
    return drop_rows_by_id(docs, leaks.select(id_column), id_column)
