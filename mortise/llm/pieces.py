"""Convert texts word by word, processing each distinct word only once.

Tokenising, hashing and classifying all operate on one word at a time, and words repeat. Each batch
of texts is therefore split into *pieces* and deduplicated with Arrow. Cheap conversions process the
distinct pieces in bulk (:func:`find_tokens`); expensive ones use a bounded cache
(:class:`PieceConverter`, or :class:`PieceTable` when each result is only a few numbers).
"""

import re
from collections.abc import Callable, Iterable
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import DTypeLike

from mortise.llm.ragged import Ragged, mix64, lengths_to_offsets

CACHE_BYTES = 12 * 2**20

_BYTES_PER_ENTRY = 120
_TABLE_SLOTS = 2**21
_KEY_BYTES = 24
_ITEMS_PER_SLOT = 11
# A lone surrogate is a safe delimiter because it cannot occur in decoded text.
_END_OF_PIECE = "\ud800"


def find_piece_bounds(texts: Ragged, before_stops: bool = False) -> np.ndarray:
    """Return byte offsets of text boundaries and of ASCII whitespace after a visible character.

    Each piece is a word with its leading whitespace. Whitespace runs are never split, even if they
    contain Unicode spaces, which all start with byte C2, E1, E2 or E3 in UTF-8. With
    ``before_stops``, also split between a lowercase ASCII letter and a period or comma.
    """
    data = texts.values
    is_whitespace = (data == 0x20) | (data - np.uint8(0x09) < 5)
    may_end_whitespace = data <= 0x20
    may_end_whitespace[1:] |= data[:-1] == 0xC2
    may_end_whitespace[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~may_end_whitespace[:-1]
    if before_stops:
        is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
        is_boundary[1:-1] |= is_punctuation & (data[:-1] - np.uint8(ord("a")) < 26)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _convert_by_piece(
    texts: pa.Array,
    convert: Callable[[pa.Array], pa.Array],
    dtype: DTypeLike,
    before_stops: bool,
) -> Ragged:
    """Apply ``convert`` to the distinct pieces and concatenate its binary results per text."""
    utf8 = Ragged.from_binary(texts)
    bounds = find_piece_bounds(utf8, before_stops)
    pieces = Ragged(utf8.values, bounds).to_binary().dictionary_encode()
    converted = convert(pieces.dictionary)
    items = Ragged.from_binary(converted.take(pieces.indices), dtype)
    return Ragged(items.values, items.offsets[np.searchsorted(bounds, utf8.offsets)])


def find_tokens(
    texts: pa.Array,
    normalise: Callable[[str], str],
    pattern: str,
    encode_matches: Callable[[list[str]], np.ndarray],
    dtype: DTypeLike,
) -> Ragged:
    """Return an item of ``dtype`` for each match of ``pattern`` in each normalised text.

    ``encode_matches`` maps a list of matches to their items. The pattern must have no capture
    groups, and must not match whitespace or span a letter and a following period or comma. Null
    text is treated as empty.
    """

    def convert(distinct_pieces: pa.Array) -> pa.Array:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        decoded = map(bytes.decode, pieces, repeat("utf-8"), repeat("replace"))
        joined = _END_OF_PIECE.join([*map(normalise, decoded), ""])
        matches = np.array(re.findall(f"{_END_OF_PIECE}|{pattern}", joined), object)
        is_delimiter = matches == _END_OF_PIECE
        counts = np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        return Ragged(
            encode_matches(matches[~is_delimiter].tolist()), lengths_to_offsets(counts)
        ).to_binary()

    return _convert_by_piece(texts, convert, dtype, before_stops=True)


class PieceConverter:
    """Converts texts piece by piece with a bounded cache, concatenating the results per text.

    ``convert`` takes a list of pieces and returns each piece's ``dtype`` items as bytes.
    """

    def __init__(
        self,
        convert: Callable[[list[str]], Iterable[bytes]],
        dtype: DTypeLike,
        cache_bytes: int | None = None,
    ):
        self.dtype = np.dtype(dtype)
        self._convert = convert
        self._cache_bytes = cache_bytes
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    @classmethod
    def one_by_one(
        cls, convert: Callable[[str], bytes], dtype: DTypeLike
    ) -> "PieceConverter":
        """Build a converter from a function that converts a single piece."""
        return cls(partial(map, convert), dtype)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Convert a string column, treating nulls as empty."""
        return _convert_by_piece(texts, self._look_up, self.dtype, before_stops=False)

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, pieces))
        miss_indices = [index for index, items in enumerate(results) if items is None]
        new_pieces = pieces[miss_indices]
        converted = self._convert(
            [piece.decode(errors="replace") for piece in new_pieces]
        )
        for index, piece, items in zip(miss_indices, new_pieces, converted):
            results[index] = self._known[piece] = items
            self._known_bytes += len(piece) + len(items) + _BYTES_PER_ENTRY
        while self._known_bytes > (self._cache_bytes or CACHE_BYTES):
            self._forget_newest()
        return pa.array(results, pa.large_binary())

    def _forget_newest(self) -> None:
        """Evict the newest cache entries, since frequent words tend to be cached first."""
        for piece in list(islice(reversed(self._known), len(self._known) // 8 + 1)):
            self._known_bytes -= (
                len(piece) + len(self._known.pop(piece)) + _BYTES_PER_ENTRY
            )


class PieceTable:
    """An array-backed :class:`PieceConverter` that also splits before periods and commas.

    The cache is direct-mapped: each piece hashes to one slot, which stores its bytes and items
    until a collision evicts them. Cache hits therefore have no per-piece Python overhead. Pieces
    that do not fit in a slot are not cached and are converted again on each call.
    """

    def __init__(
        self, convert: Callable[[list[str]], Iterable[bytes]], dtype: DTypeLike
    ):
        self.dtype = np.dtype(dtype)
        self._convert = convert
        self._keys = np.zeros((_TABLE_SLOTS, _KEY_BYTES // 8), np.uint64)
        # The first element of each slot stores its item count.
        self._items = np.zeros((_TABLE_SLOTS, 1 + _ITEMS_PER_SLOT), dtype)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Convert a string column, treating nulls as empty."""
        return _convert_by_piece(texts, self._look_up, self.dtype, before_stops=True)

    @staticmethod
    def _keys_of(pieces: Ragged) -> np.ndarray:
        """Build zero-padded, fixed-width cache keys with the piece length in the last byte."""
        windows = sliding_window_view(
            np.pad(pieces.values, (0, _KEY_BYTES)), _KEY_BYTES
        )
        lengths = np.minimum(pieces.lengths, _KEY_BYTES).astype(np.uint8)
        keys = windows[pieces.offsets[:-1]]
        keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < lengths[:, None]
        keys[:, -1] = lengths
        return keys.view(np.uint64)

    def _look_up(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = Ragged.from_binary(distinct_pieces)
        positions = np.arange(_ITEMS_PER_SLOT, dtype=self.dtype)
        keys = self._keys_of(pieces)
        hashes = reduce(lambda acc, word: mix64(acc + word), keys.T, np.uint64(0))
        slots = (hashes % _TABLE_SLOTS).astype(np.int64)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        entries = self._items.take(slots[is_hit], axis=0)
        cached = Ragged(
            entries[:, 1:][positions < entries[:, :1]],
            lengths_to_offsets(entries[:, 0]),
        )

        miss_indices = np.flatnonzero(~is_hit)
        texts = distinct_pieces.take(miss_indices).to_numpy(zero_copy_only=False)
        converted = pa.array(
            self._convert([text.decode(errors="replace") for text in texts]), "binary"
        )
        items = Ragged.from_binary(converted, self.dtype)
        cacheable = np.flatnonzero(
            (pieces.lengths[miss_indices] < _KEY_BYTES)
            & (items.lengths <= len(positions))
        )
        write_slots, first_indices = np.unique(
            slots[miss_indices[cacheable]], return_index=True
        )
        items = items.take(cacheable[first_indices])
        rows = np.zeros((len(write_slots), 1 + len(positions)), self.dtype)
        rows[:, 0] = items.lengths
        rows[:, 1:][positions < rows[:, :1]] = items.values
        self._keys[write_slots], self._items[write_slots] = (
            keys[miss_indices[cacheable[first_indices]]],
            rows,
        )

        order = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached.to_binary(), converted]).take(order)
