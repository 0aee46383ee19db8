"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Based on Deng, Li, Wen and Feng (2015). Two similar sets differ in only a few shingles. If shingles
are hashed into more segments than that, the sets must have identical segments, or enough segments
that differ by one shingle. Only sets that collide in an inverted index of segments and their
one-deletion neighbours are compared, and each set selects the lowest-cost index probes that
guarantee no match is missed.

* :mod:`.shingles` converts texts to sets, and :mod:`.segments` segments them by size band.
* :mod:`.screen` prunes the many documents with too little overlap to have any match.
* :mod:`.allocation` indexes the remaining documents and selects the probes for each.
* :mod:`.verify` compares the candidates exactly, in tiles of bounded size.
* :mod:`.join` orchestrates these steps.
"""

from mortise.llm.jaccard.join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
)

__all__ = ["drop_near_duplicates", "similar_pairs", "similarity_groups"]
