"""Train a secret tagger on a corpus, and detect or redact the secrets in that corpus."""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, min_by, pmod, xxhash64

from mortise.llm.secret_scan.crf import (
    BEGIN,
    INSIDE,
    OUTSIDE,
    LabelledTokens,
    Tagger,
    fit_tagger,
)
from mortise.llm.secret_scan.examples import ExampleGenerator
from mortise.llm.secret_scan.features import N_FEATURES, Tokens
from mortise.llm.secret_scan.patterns import Span, find_pattern_spans, decode_text_at
from mortise.llm.tasks import Batches, derive_columns, map_batches, slice_batches

TAGGED_KIND = "tagged"

_EXCERPT_RADIUS = 120
_EXAMPLES_PER_BATCH = 400
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _extract_excerpts(texts: pa.Array) -> list[pa.Array]:
    """Extract whole words around each text's first pattern match, or a hash-derived offset if none."""
    texts, excerpts = texts.fill_null(""), []
    for row, spans in enumerate(find_pattern_spans(texts)):
        text = decode_text_at(texts, row)
        center = (
            spans[0].start
            if spans
            else zlib.crc32(texts[row].as_buffer()) % (len(text) + 1)
        )
        start = max(center - _EXCERPT_RADIUS, 0)
        end = center + _EXCERPT_RADIUS
        words = text[start:end].split(" ")
        excerpts.append(" ".join(words[start > 0 : len(words) - (end < len(text))]))
    excerpts = pa.array(excerpts, pa.string())
    return [excerpts, pa.array(map(bool, find_pattern_spans(excerpts)), pa.bool_())]


def _label_tokens(examples: Sequence[tuple[str, list[Span]]]) -> LabelledTokens:
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = Tokens.of(texts)
    (starts, ends), offsets = tokens.places(), tokens.records.offsets
    tags = np.full(len(starts), OUTSIDE)
    for row, ((_, synthetic_spans), pattern_spans) in enumerate(
        zip(examples, find_pattern_spans(texts))
    ):
        row_slice = slice(offsets[row], offsets[row + 1])
        for start, end in _merge_spans(synthetic_spans or pattern_spans):
            span_indices = np.flatnonzero(
                (ends[row_slice] > start) & (starts[row_slice] < end)
            )
            tags[row_slice][span_indices] = np.where(
                span_indices == span_indices[0], BEGIN, INSIDE
            )
    return LabelledTokens(tokens.features(), tokens.line_starts(), tags)


def train_secret_tagger(
    docs: DataFrame,
    text_column: str = "text",
    *,
    max_excerpts: int = 1600,
    n_synthetic: int = 5000
) -> Tagger:
    """Fit the tagger on up to ``max_excerpts`` short excerpts and ``n_synthetic`` synthetic lines.

    Excerpts are sampled by hash from all texts, half of them around pattern matches, which supply
    the labels. The synthetic lines embed other secret formats in text from the corpus, and are
    enough to train on if the corpus is empty. Training is deterministic for the same texts.
    """
    texts = docs.select(text_column)
    candidates = derive_columns(
        texts, text_column, _extract_excerpts, "text string, hit boolean"
    )
    # Keep the excerpt with the lowest hash in each bucket, which also deduplicates the sample.
    text_hash = xxhash64("text")
    sampled = candidates.groupBy(pmod(text_hash, lit(max_excerpts // 2)), "hit").agg(
        min_by("text", text_hash)
    )
    excerpts = sorted(sampled.collect())
    generator = ExampleGenerator(
        [text for _, has_match, text in excerpts if not has_match]
    )
    examples = [(text, []) for _, _, text in excerpts] + [
        generator.example() for _ in range(n_synthetic)
    ]
    n_batches = -(-len(examples) // _EXAMPLES_PER_BATCH)
    return fit_tagger(
        [_label_tokens(examples[i::n_batches]) for i in range(n_batches)], N_FEATURES
    )


def _merge_spans(spans: Sequence[Span]) -> list[list[int]]:
    """Merge overlapping or adjacent spans into intervals sorted by start offset."""
    intervals: list[list[int]] = []
    for span in sorted(spans, key=lambda span: span.start):
        if intervals and span.start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], span.end)
        else:
            intervals.append([span.start, span.end])
    return intervals


def _find_tagged_spans(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    tokens = Tokens.of(texts)
    tags = tagger.decode(tokens.features(), tokens.line_starts())
    first_indices = np.flatnonzero(tags == BEGIN)
    last_indices = np.flatnonzero((tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE))
    (starts, ends), rows = tokens.places(), tokens.records.owner_of(first_indices)
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, start, end in zip(
        rows.tolist(), starts[first_indices].tolist(), ends[last_indices].tolist()
    ):
        spans[row].append(Span(TAGGED_KIND, start, end))
    return spans


def find_secret_spans(
    texts: pa.Array, tagger: Tagger, whole_matches: bool = False
) -> list[list[Span]]:
    """Return each text's pattern matches and any tagged spans extending past them, sorted by start."""
    spans_by_row = []
    for pattern_spans, tagged_spans in zip(
        find_pattern_spans(texts, whole_matches), _find_tagged_spans(texts, tagger)
    ):
        spans, max_end = [], 0
        for span in sorted(pattern_spans + tagged_spans, key=lambda span: span.start):
            if span.kind != TAGGED_KIND or span.end > max_end:
                spans.append(span)
                max_end = max(max_end, span.end)
        spans_by_row.append(spans)
    return spans_by_row


def find_secrets(
    docs: DataFrame,
    tagger: Tagger,
    text_column: str = "text",
    *,
    whole_matches: bool = False
) -> DataFrame:
    """Replace the text column with ``secrets``, an array of ``(kind, start, end)``.

    Offsets are in code points and ``end`` is exclusive. Every pattern match is included, with kind
    ``assign``, ``access`` or ``hex``, and the tagger adds spans of kind ``tagged``. Spans are sorted
    by start, then by kind in that order. The full text is scanned, and null or empty texts have no
    secrets. Other columns are preserved, except that an existing ``secrets`` column is replaced.

    An ``assign`` span covers the assigned value; with ``whole_matches`` it starts at the name.
    """

    def detect_secrets(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(find_secret_spans(texts, tagger, whole_matches), _SPANS_ARROW_TYPE)
        ]

    secrets_schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return derive_columns(docs, text_column, detect_secrets, secrets_schema)


def redact_secrets(
    docs: DataFrame,
    tagger: Tagger,
    text_column: str = "text",
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each merged :func:`find_secrets` span with ``placeholder``, leaving the rest unchanged."""

    def redact_text(text: str, spans: list[Span]) -> str:
        bounds = [
            0,
            *(offset for interval in _merge_spans(spans) for offset in interval),
            len(text),
        ]
        return placeholder.join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    def redact_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, text_column):
            texts = batch[text_column]
            spans_by_row = find_secret_spans(texts, tagger)
            redacted = [
                redact_text(decode_text_at(texts, row), spans)
                for row, spans in enumerate(spans_by_row)
                if spans
            ]
            mask = pa.array(map(bool, spans_by_row), pa.bool_())
            texts = pc.replace_with_mask(texts, mask, pa.array(redacted, texts.type))
            column_index = batch.schema.get_field_index(text_column)
            yield batch.set_column(column_index, batch.field(column_index), texts)

    return map_batches(docs, redact_batches, docs.schema)
