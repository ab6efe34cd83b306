"""PartEnum signatures: similar sets are certain to share one.

Two sets A and B with Jaccard similarity of at least t, where A is the
smaller one, differ in at most k = |A| * (1 - t) / t elements. Sizes are put
into bands, and each band has its own k for its largest size. The hash range
is cut into first-level parts, so that for every such pair at least one part
differs in at most one element; each part is cut into three subparts, of which
at least two then agree. A signature is the content of one pair of subparts, so
the pair of sets shares a signature. A set belongs to the band of its own size
and to those whose smaller sets it can still match.
"""

from __future__ import annotations

import numpy as np

from visitflow.llm.shingles import mix

# Largest size of a band over its smallest one. Wider bands give fewer but
# less selective signatures.
BAND_RATIO = 1.4

_BAND = np.uint64(0xA0761D6478BD642F)
_PART = np.uint64(0xE7037ED1A0B428DB)


class SizeBands:
    """Bands of set sizes for one threshold, in per cent, and their parts."""

    def __init__(self, percent: int) -> None:
        if not 50 <= percent <= 100:
            raise ValueError("the similarity threshold must lie between 50 and 100 per cent")
        self.percent = percent
        self.low: list[int] = []
        self.high: list[int] = []
        self.parts: list[int] = []
        self.spare: list[int] = []

    def cover(self, size: int) -> None:
        """Add bands until one holds ``size``."""
        while not self.high or self.high[-1] < size:
            low = self.high[-1] + 1 if self.high else 1
            high = max(low, int(low * BAND_RATIO))
            differing = high * (100 - self.percent) // self.percent
            parts = differing // 2 + 1
            # Parts beyond the needed ones: that many agreeing parts may be
            # empty in both sets before empty parts need signatures too.
            spare = parts // 50 + 1 if parts > 3 else 0
            self.low.append(low)
            self.high.append(high)
            self.parts.append(parts + spare)
            self.spare.append(spare)

    def of(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Pairs of (set numbers, their bands): own band, then smaller ones in reach."""
        self.cover(int(sizes.max(initial=1)))
        own = np.searchsorted(np.array(self.high), sizes)
        members = np.flatnonzero(sizes > 0)
        found = [(members, own[members])]
        step = 1
        while len(members):
            band = own[members] - step
            reach = np.array(self.high)[np.maximum(band, 0)] * 100 >= self.percent * sizes[members]
            members, band = members[(band >= 0) & reach], band[(band >= 0) & reach]
            if len(members):
                found.append((members, band))
            step += 1
        return found


def signatures(values: np.ndarray, sizes: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sets given as ascending hashes laid end to end.

    Returns the set number and the signature of each, as parallel arrays.
    """
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + _PART))])
    owners, found = [], []
    for members, band in bands.of(sizes):
        n_parts = np.array(bands.parts)[band]
        spare = np.array(bands.spare)[band]
        # Subparts are ranges of hashes, so each is a run of the sorted set.
        n_sub = 3 * n_parts
        owner = np.repeat(np.arange(len(members)), sizes[members])
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes[members]) - sizes[members], sizes[members])
        position = first[members][owner] + offset
        sub = ((values[position] >> np.uint64(32)) * n_sub[owner].astype(np.uint64)) >> np.uint64(32)
        base = np.concatenate([[0], np.cumsum(n_sub)]).astype(np.int64)
        cell = base[owner] + sub.astype(np.int64)
        count = np.bincount(cell, minlength=base[-1]).astype(np.int64)
        end = np.cumsum(count)
        # Runs follow one another in the order of ``position``.
        shift = np.repeat(first[members] - (np.cumsum(sizes[members]) - sizes[members]), n_sub)
        content = sums[end + shift] - sums[end - count + shift]
        content, count = content.reshape(-1, 3), count.reshape(-1, 3)
        part_owner = np.repeat(np.arange(len(members)), n_parts)
        part = np.arange(len(part_owner)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
        tag = band[part_owner].astype(np.uint64) * _BAND + part.astype(np.uint64) * _PART
        for left_out in range(3):
            kept = count.sum(axis=1) - count[:, left_out]
            value = mix(content.sum(axis=1) - content[:, left_out] + mix(tag * np.uint64(3) + np.uint64(left_out)))
            empty = kept == 0
            # Sets with many empty pairs of subparts could agree in those alone.
            n_empty = np.bincount(part_owner[empty], minlength=len(members))
            use = ~empty | (n_empty > spare)[part_owner]
            owners.append(members[part_owner[use]])
            found.append(value[use])
    if not found:
        return first[:0], values[:0]
    return np.concatenate(owners), np.concatenate(found)
