"""Partition the shingle hash space into segments, using more segments for larger sets.

Set sizes are grouped into bands, and a pair of sets is segmented using the smaller set's band.
Bands are wide enough that any smaller match falls in a set's own band or the one below. Each set is
therefore indexed in its own band, and probes that band and, if its size allows, the lower one.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np

from mortise.llm.ragged import Ragged, mix64, lengths_to_offsets, ranges

_MAX_SET_SIZE = 2**30
_BAND_RATIO = Fraction(3, 2)
# Add one spare segment per this many required segments, so a set can skip its most frequent ones.
_NEEDED_PER_SPARE = 6


@dataclass(frozen=True)
class SegmentedSets:
    """The sets at indices ``rows`` of a batch, each partitioned into the segments of one band."""

    rows: np.ndarray
    sums: Ragged
    shingles: Ragged
    segment_of_shingle: np.ndarray

    def signatures(self) -> np.ndarray:
        """Return a hash per segment. Equal hashes mean the same band, segment and shingles."""
        return mix64(self.sums.values)

    def deletion_signatures(self, selected: np.ndarray) -> np.ndarray:
        """Return the signature of each selected shingle's segment with that shingle removed."""
        return mix64(
            self.sums.values[self.segment_of_shingle[selected]]
            - self.shingles.values[selected]
        )


class SizeBands:
    """The size bands for a similarity threshold."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                ceil(upper_bounds[-1] * max(_BAND_RATIO, 1 / threshold))
            )
        self._tops = np.array(upper_bounds)
        min_segments = self._most_differing(self._tops, own=True) + 1
        self._n_segments = min_segments + min_segments // _NEEDED_PER_SPARE + 1

    def _band(self, sizes: np.ndarray, own: bool) -> np.ndarray:
        """Return each set's own or lower band index, or -1 if that band cannot contain a match."""
        band = np.searchsorted(self._tops, sizes)
        if own:
            return np.where(sizes > 0, band, -1)
        numer, denom = self.threshold.as_integer_ratio()
        return np.where(
            (band > 0) & (self._tops[band - 1] * denom >= sizes * numer), band - 1, -1
        )

    def _most_differing(self, sizes: np.ndarray, own: bool) -> np.ndarray:
        """Return an upper bound on the size of the symmetric difference of two similar sets."""
        numer, denom = self.threshold.as_integer_ratio()
        if own:
            return sizes * (denom - numer) // numer
        return (
            (sizes + self._tops[self._band(sizes, own)])
            * (denom - numer)
            // (denom + numer)
        )

    def n_segments(self, sizes: np.ndarray, own: bool) -> np.ndarray:
        """Return the segment count for each set size, or 0 if the band does not apply."""
        band = self._band(sizes, own)
        return np.where(band >= 0, self._n_segments[band], 0)

    def least_equal(self, sizes: np.ndarray, own: bool) -> np.ndarray:
        """Return the minimum number of segments a set must share with any match in the band."""
        return np.maximum(
            self.n_segments(sizes, own) - self._most_differing(sizes, own), 1
        )

    def cut(self, sets: Ragged, own: bool) -> SegmentedSets:
        """Segment sorted sets by their own or lower band, omitting sets that cannot match there."""
        band = self._band(sets.lengths, own)
        rows = np.flatnonzero(band >= 0)
        shingles, band = sets.take(rows), band[rows]
        counts = self._n_segments[band]
        offsets = lengths_to_offsets(counts)

        # Segments are hash ranges, so each is a contiguous slice of its sorted set.
        high_bits = (shingles.values >> np.uint64(33)).astype(np.int64)
        segment = high_bits * np.repeat(counts, shingles.lengths) >> 31
        segment += np.repeat(offsets[:-1], shingles.lengths)
        boundaries = lengths_to_offsets(np.bincount(segment, minlength=offsets[-1]))
        sums = np.diff(np.pad(np.cumsum(shingles.values), (1, 0))[boundaries])
        sums += mix64(ranges(band << 40, counts))
        return SegmentedSets(rows, Ragged(sums, offsets), shingles, segment)
