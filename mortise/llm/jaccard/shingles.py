"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from mortise.llm.ragged import Ragged, lengths_to_offsets, ranges, hash_windows


def _hash_words(texts: pa.Array) -> Ragged:
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return Ragged(hashes[words.indices.to_numpy()], lengths_to_offsets(lengths))


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingles as 64-bit hashes in ascending order.

    Texts are lowercased (ASCII only) and split on ASCII whitespace. A text shorter than ``width``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = _hash_words(texts)
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    windows = hash_windows(np.pad(words.values, (0, width)), width)
    hashes = Ragged(
        windows[ranges(words.offsets[:-1], counts)], lengths_to_offsets(counts)
    )
    for short_row in np.flatnonzero((words.lengths > 0) & (words.lengths < width)):
        hashes[short_row][0] = xxh3_64_intdigest(words[short_row].tobytes())
    for shingles in hashes:
        shingles.sort()

    is_first = np.ones(len(hashes.values) + 1, bool)
    is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_first[hashes.offsets] = True
    return Ragged(
        hashes.values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[hashes.offsets]
    )


def compute_fingerprints(sets: Ragged) -> pa.Array:
    """Return a 128-bit digest of each set."""
    return pa.array(
        [xxh3_128_digest(shingles.tobytes()) for shingles in sets], pa.binary()
    )
