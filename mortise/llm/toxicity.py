"""Toxicity scoring based on compression distance.

Two Zstandard dictionaries are trained, one on toxic and one on non-toxic text. Every window of a
document is compressed with both, and its *gain* is the number of bytes the toxic dictionary saves.
A document is scored by its most toxic passage: the contiguous run of windows whose gains most
exceed a calibrated threshold. Surrounding clean text does not dilute that passage. It only adds a
multiple-comparisons penalty that is logarithmic in the number of pages.

Two choices make the distance sensitive to the few words that distinguish a toxic text:

* Words are compressed as eight-byte hashes, so a match covers a whole word and saves the same
  number of bytes regardless of word length.
* Each dictionary holds the words typical of its class, plus the most frequent words overall.
  Zstandard's own trainer keeps only the most frequent strings, which do not separate the classes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, expr, lit
from xxhash import xxh3_64_digest

from mortise.llm.pieces import find_tokens
from mortise.llm.ragged import Ragged, lengths_to_offsets, ranges, hash_windows
from mortise.llm.tasks import Batches, derive_columns, map_batches, slice_batches
from mortise.llm.workers import once_per_step
from mortise.operators.ordering import top_k_per_group
from mortise.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.7
WINDOW_WORDS = 64
TYPICAL_WORDS = 8192
COMMON_WORDS = 256

# Minimum frequency ratio and log-likelihood ratio for a word to be typical of a class.
_MIN_ODDS = 10
_MIN_EVIDENCE = 5.5
# Size differences up to this many bytes can be noise from the entropy coder.
_NOISE_BYTES = 1
_N_FOLDS = 5
_CODE_BYTES = 8
_BYTES_SAVED_PER_MATCH = 5
_WINDOWS_PER_PAGE = 16
_CELLS_PER_UNIT = 16
_RIDGE_PENALTY = 0.05
# Zstandard stores a window raw unless it saves enough, and skips matches at its very end.
_PADDING = bytes(48)
_WORD_PATTERN = r"[^\W_]+"


def _encode_words(texts: pa.Array) -> Ragged:
    def hash_words(words: list[str]) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(xxh3_64_digest, map(str.encode, words))), np.uint64
        )

    return find_tokens(texts, str.casefold, _WORD_PATTERN, hash_words, np.uint64)


@once_per_step
def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=17,
        chain_log=17,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw contents of the non-toxic (``ordinary``) and toxic Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def gains(self, words: Ragged) -> Ragged:
        """Return the bytes saved by the toxic dictionary for each window of each text."""
        counts = -(-words.lengths // WINDOW_WORDS)
        starts = np.repeat(words.offsets[:-1], counts) + WINDOW_WORDS * ranges(
            0 * counts, counts
        )
        ends = np.minimum(starts + WINDOW_WORDS, np.repeat(words.offsets[1:], counts))
        data = words.values.tobytes()
        bounds = _CODE_BYTES * np.column_stack([starts, ends])
        windows = [data[start:end] + _PADDING for start, end in bounds.tolist()]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_build_compressor(content).compress, windows)), np.int64
            )
            for content in (self.ordinary, self.toxic)
        )
        savings = ordinary_sizes - toxic_sizes
        return Ragged(
            np.where(savings > _NOISE_BYTES, savings, 0), lengths_to_offsets(counts)
        )


@dataclass(frozen=True)
class WindowScale:
    """The gain above which a window indicates toxicity, and the log-odds per additional byte."""

    threshold: float
    odds_per_byte: float

    @classmethod
    def between(cls, ordinary_rate: float, toxic_rate: float) -> "WindowScale":
        """Derive the scale from the likelihood ratio of two Poisson rates of matches per window."""
        if toxic_rate <= ordinary_rate:
            return cls(0.0, 0.0)
        log_odds = math.log(toxic_rate / ordinary_rate) / _BYTES_SAVED_PER_MATCH
        # Multiples of 1/16 sum exactly, so a score does not depend on the other texts in its batch.
        return cls(
            math.ceil((toxic_rate - ordinary_rate) / log_odds * 16) / 16, log_odds
        )

    def evidence(self, gains: Ragged) -> np.ndarray:
        """Return log1p of the length-penalized log-odds of each text's highest-scoring run."""
        margins = gains.values - self.threshold
        prefix_sums = np.cumsum(margins) - gains.owners * (np.abs(margins).sum() + 1)
        run_sums = Ragged(
            prefix_sums - np.minimum.accumulate(prefix_sums - margins), gains.offsets
        )
        penalty = np.log1p(gains.lengths / _WINDOWS_PER_PAGE)
        return np.log1p(
            np.maximum(self.odds_per_byte * run_sums.reduce(np.maximum) - penalty, 0)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: dictionaries, gain scale, and calibration intercept and slope."""

    dictionaries: CompressionDictionaries
    scale: WindowScale
    calibration: tuple[float, float]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        intercept, slope = self.calibration
        return _sigmoid(
            intercept
            + slope * self.scale.evidence(self.dictionaries.gains(_encode_words(texts)))
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _compute_minhashes(words: Ragged) -> np.ndarray:
    """Return each text's MinHash over word trigrams, which near-duplicates are likely to share."""
    trigram_hashes = hash_windows(np.pad(words.values, (0, 2)), 3)
    counts = np.maximum(words.lengths - 2, 0)
    hashes = Ragged(
        trigram_hashes[ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
    )
    return np.where(counts > 0, hashes.reduce(np.minimum), words.reduce(np.add)).view(
        np.int64
    )


def _count_words(
    labelled_df: DataFrame, n_candidates: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each word's document frequency by fold and label, counting near-duplicates once.

    Returns the candidate dictionary words, their counts, and the totals over all words.
    """

    def extract_features(texts: pa.Array) -> list:
        words = _encode_words(texts)
        return [
            _compute_minhashes(words),
            words.reduce(np.add).view(np.int64),
            words.to_lists(np.int64),
        ]

    schema = "family bigint, digest bigint, words array<bigint>"
    features_df = derive_columns(labelled_df, "text", extract_features, schema)
    features_df = features_df.withColumn("words", array_distinct("words"))
    words_df = top_k_per_group(
        features_df, 1, ["family", "label"], ["digest"]
    ).selectExpr(
        f"2 * pmod(family, {_N_FOLDS}) + label AS cell", "explode(words) AS word"
    )
    count_columns = [f"n{cell}" for cell in range(2 * _N_FOLDS)]
    count_exprs = (
        expr(f"count_if(cell = {cell}) AS {name}")
        for cell, name in enumerate(count_columns)
    )
    counts_df = materialize(words_df.groupBy("word").agg(*count_exprs))
    totals = np.array(
        [total or 0 for total in counts_df.agg(*map(F.sum, count_columns)).first()]
    )

    ordinary_freq, toxic_freq = (
        sum(map(col, count_columns[label::2])) / max(int(totals[label::2].sum()), 1)
        for label in (0, 1)
    )
    candidate_dfs = [
        counts_df.filter(freq > baseline * (_MIN_ODDS / 2)).orderBy(freq.desc(), "word")
        for freq, baseline in (
            (toxic_freq, ordinary_freq),
            (ordinary_freq, toxic_freq),
            (toxic_freq + ordinary_freq, lit(0)),
        )
    ]
    rows = {tuple(row) for df in candidate_dfs for row in df.take(n_candidates)}
    table = np.array(sorted(rows), np.int64).reshape(-1, 1 + len(count_columns))
    return (
        table[:, 0],
        table[:, 1:].reshape(-1, _N_FOLDS, 2),
        totals.reshape(_N_FOLDS, 2),
    )


def _train_dictionaries(
    words: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    n_typical: int,
    n_common: int,
) -> CompressionDictionaries:
    """Select the words of both dictionaries from per-class word counts and class totals."""
    priors = (totals + 1) / (totals.sum() + 2)
    word_totals = counts.sum(axis=1)
    expected = np.maximum(word_totals, 1)[:, None] * priors
    evidence = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    rates = counts / priors
    is_typical = (rates >= _MIN_ODDS * rates[:, ::-1]) & (evidence >= _MIN_EVIDENCE)[
        :, None
    ]

    def pack_top_words(mask: np.ndarray, scores: np.ndarray, limit: int) -> bytes:
        return words[mask][np.argsort(scores[mask], kind="stable")][-limit:].tobytes()

    # Common words go last so their match offsets, and thus costs, are equal in both dictionaries.
    common = pack_top_words(~is_typical.any(axis=1), word_totals, n_common)
    return CompressionDictionaries(
        *(pack_top_words(mask, evidence, n_typical) + common for mask in is_typical.T)
    )


def _estimate_window_scale(
    words: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    out_of_fold_dicts: Sequence[CompressionDictionaries],
) -> WindowScale:
    """Estimate the scale from each class's out-of-fold match rate on toxic-only words."""
    matches = np.zeros(2)
    for fold, dictionaries in enumerate(out_of_fold_dicts):
        toxic_words, ordinary_words = (
            np.frombuffer(content, np.int64)
            for content in (dictionaries.toxic, dictionaries.ordinary)
        )
        matches += counts[
            np.isin(words, np.setdiff1d(toxic_words, ordinary_words)), fold
        ].sum(axis=0)
    return WindowScale.between(
        *(WINDOW_WORDS * (matches + 1) / (totals + WINDOW_WORDS)).tolist()
    )


def _calibrate(
    labelled_df: DataFrame,
    out_of_fold_dicts: Sequence[CompressionDictionaries],
    scale: WindowScale,
) -> tuple[float, float]:
    """Fit a logistic regression to the out-of-fold evidence of all rows.

    The evidence is binned, so only a histogram of bounded size is collected to the driver.
    """

    def compute_binned_evidence(texts: pa.Array) -> list:
        words = _encode_words(texts)
        folds = _compute_minhashes(words) % _N_FOLDS
        evidence = np.zeros(len(words))
        for fold, dictionaries in enumerate(out_of_fold_dicts):
            indices = np.flatnonzero(folds == fold)
            evidence[indices] = scale.evidence(dictionaries.gains(words.take(indices)))
        return [np.rint(evidence * _CELLS_PER_UNIT) / _CELLS_PER_UNIT]

    evidence_df = derive_columns(
        labelled_df, "text", compute_binned_evidence, "evidence double"
    )
    histogram = np.array(
        sorted(evidence_df.groupBy(*evidence_df.columns).count().collect())
    )
    labels, evidence, counts = histogram.reshape(-1, 3).T
    features = np.column_stack([np.ones(len(labels)), evidence])
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (probs - labels)) + _RIDGE_PENALTY * weights
        hessian = (
            features.T * (counts * probs * (1 - probs))
        ) @ features + _RIDGE_PENALTY * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return tuple(weights.tolist())


def train_toxicity(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "toxic",
    *,
    typical_words: int = TYPICAL_WORDS,
    common_words: int = COMMON_WORDS,
) -> ToxicityModel:
    """Train a toxicity model on all rows labelled 0 or 1; other rows are ignored.

    Words are counted in Spark, and no text is collected to the driver. Each dictionary holds up to
    ``typical_words`` class-specific words and ``common_words`` shared ones. Without labelled rows
    every text scores 0.5, and with only one class all texts get the same score.
    """
    labelled_df = labelled_df.select(col(label_column).try_cast("int"), text_column)
    labelled_df = labelled_df.toDF("label", "text").filter("label IN (0, 1)")
    sizes = typical_words, common_words
    words, counts, totals = _count_words(labelled_df, 2 * max(sizes))
    all_counts = counts.sum(axis=1)
    all_totals = totals.sum(axis=0)
    out_of_fold_dicts = [
        _train_dictionaries(
            words, all_counts - counts[:, fold], all_totals - totals[fold], *sizes
        )
        for fold in range(_N_FOLDS)
    ]
    # The calibration is only valid for words that appear in an out-of-fold dictionary.
    contents = b"".join(dicts.ordinary + dicts.toxic for dicts in out_of_fold_dicts)
    in_any_fold = np.isin(words, np.frombuffer(contents, np.int64))
    dictionaries = _train_dictionaries(
        words[in_any_fold], all_counts[in_any_fold], all_totals, *sizes
    )
    scale = _estimate_window_scale(words, counts, all_totals, out_of_fold_dicts)
    return ToxicityModel(
        dictionaries, scale, _calibrate(labelled_df, out_of_fold_dicts, scale)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with a ``score`` between 0 and 1, without a shuffle.

    The score uses every window of the text and depends only on the text. A null or empty text
    scores the same as one with no gain in any window. Other columns pass through, except an
    existing ``score`` column.
    """
    return derive_columns(
        docs, text_column, lambda texts: [model.score(texts)], "score double"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, text_column):
            yield batch.filter(model.score(batch[text_column]) < threshold)

    return map_batches(docs, filter_batches, docs.schema)
