"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each integer is split into chunks, least significant bits first. Level 0 holds the first chunk of
every integer, level 1 the second chunk of those that have one, and so on. A continuation bitmap
per level marks the integers with more chunks, and an integer's index in the next level is its
rank: the number of set bits before its own. A rank directory stores that count for every group of
512 chunks, so random access takes one small read per level and decodes no other integer.

A group is stored as its rank directory entry, its continuation bitmap, and one 512-bit plane for
each bit of the chunk. The last level has only bit planes.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

GROUP_SIZE = 512

_PLANE_BYTES = GROUP_SIZE // 8
_CONTINUATION_BITS = 1 + 32 / GROUP_SIZE

# Takes a length and an offset, and returns that byte range.
RangeReader = Callable[[int, int], bytes]


@dataclass(frozen=True)
class Level:
    """The shape of one level: ``count`` chunks of ``width`` bits."""

    width: int
    count: int
    last: bool

    @property
    def group_type(self) -> np.dtype:
        """The structured dtype of one group."""
        header_fields = (
            [] if self.last else [("rank", "<u4"), ("more", "u1", (_PLANE_BYTES,))]
        )
        return np.dtype([*header_fields, ("planes", "u1", (self.width, _PLANE_BYTES))])

    @property
    def n_groups(self) -> int:
        """The number of groups. The last group is zero-padded."""
        return -(-self.count // GROUP_SIZE)

    @property
    def n_bytes(self) -> int:
        """The serialised size of the level in bytes."""
        return self.n_groups * self.group_type.itemsize


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Return the chunk widths that store ``values`` in the fewest bits."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    counts = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, n_bits)),
    ]
    n_groups = [-(-count // GROUP_SIZE) for count in counts]

    @cache
    def find_min_cost_split(start: int) -> tuple[float, tuple[int, ...]]:
        candidates = [(n_groups[start] * (n_bits - start), (n_bits - start,))]
        for end in range(start + 1, n_bits):
            remaining_cost, widths = find_min_cost_split(end)
            level_cost = n_groups[start] * (end - start + _CONTINUATION_BITS)
            candidates.append((level_cost + remaining_cost, (end - start, *widths)))
        return min(candidates)

    return find_min_cost_split(0)[1]


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % _PLANE_BYTES)).reshape(-1, _PLANE_BYTES)


def _unpack_bits(planes: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(planes.ravel(), count=count, bitorder="little")


def encode(values: np.ndarray) -> tuple[list[Level], bytes]:
    """Encode fewer than 2**32 unsigned integers and return the levels and their bytes."""
    levels = []
    buffers = []
    widths = find_optimal_widths(values)
    for level_number, width in enumerate(widths, 1):
        level = Level(width, len(values), last=level_number == len(widths))
        groups = np.zeros(level.n_groups, level.group_type)
        for bit in range(width):
            groups["planes"][:, bit] = _pack_bits(values & (1 << bit) != 0)
        if not level.last:
            has_next_chunk = values >= 1 << width
            groups["more"] = _pack_bits(has_next_chunk)
            groups["rank"][1:] = (
                np.bitwise_count(groups["more"]).sum(axis=1).cumsum()[:-1]
            )
            values = values[has_next_chunk] >> width
        levels.append(level)
        buffers.append(groups.tobytes())
    return levels, b"".join(buffers)


def decode_all(levels: Sequence[Level], read_range: RangeReader) -> np.ndarray:
    """Decode all integers. Sequential decoding does not need the rank directory."""
    dtype = np.uint16 if sum(level.width for level in levels) <= 16 else np.uint32
    offset = sum(level.n_bytes for level in levels)
    high_bits = None
    for level in reversed(levels):
        offset -= level.n_bytes
        groups = np.frombuffer(read_range(level.n_bytes, offset), level.group_type)
        values = np.zeros(level.count, dtype)
        if not level.last:
            values[_unpack_bits(groups["more"], level.count).view(bool)] = high_bits
        for bit in reversed(range(level.width)):
            values <<= 1
            values |= _unpack_bits(groups["planes"][:, bit], level.count)
        high_bits = values
    return high_bits


def decode_one(levels: Sequence[Level], read_range: RangeReader, position: int) -> int:
    """Decode the integer at ``position``, reading one group from each level it spans."""
    if not 0 <= position < levels[0].count:
        raise IndexError(f"There is no position {position} among {levels[0].count}.")
    value = shift = offset = 0
    for level in levels:
        (group_index, slot), size = (
            divmod(position, GROUP_SIZE),
            level.group_type.itemsize,
        )
        group = np.frombuffer(
            read_range(size, offset + group_index * size), level.group_type
        )[0]
        for bit, byte in enumerate(group["planes"][:, slot // 8].tolist(), shift):
            value |= (byte >> slot % 8 & 1) << bit
        continuation_bitmap = (
            0 if level.last else int.from_bytes(group["more"].tobytes(), "little")
        )
        if not continuation_bitmap >> slot & 1:
            break
        position = (
            int(group["rank"]) + (continuation_bitmap & (1 << slot) - 1).bit_count()
        )
        shift = shift + level.width
        offset = offset + level.n_bytes
    return value
