"""Shingle sets, parity sketches, and the bounds needed for an exact similarity join on the sketches.

A sketch is an array of buckets, and each shingle is XORed into the bucket selected by its hash.
Shingles shared by two sets cancel out, and every other shingle changes a single bucket. The Hamming
distance between two sketches is therefore at most the size of the sets' symmetric difference.

Band b contains sets with more than 2^(b-1) and at most 2^b shingles, and determines the sketch
length. A pair is joined in the band of its larger set. Shingles are identified by 64-bit hashes; for
two 10,000-word texts, the probability that a collision miscounts one shingle is about 1e-11.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cratewise.llm.ragged import lengths_to_offsets
from cratewise.llm.words import Words, hash_strings

Edge = tuple[int, int, float]

BAND_MASK = 63
# In band b, similar sets are guaranteed to share at least max(1, 2^(b - MIN_SHARED_KEYS_SHIFT)) join keys.
MIN_SHARED_KEYS_SHIFT = 4

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Text similarity settings: the shingle size in ``words`` and the Jaccard threshold in ``percent``."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the similarity must be from 50 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes.

        A text shorter than the shingle size produces one shingle, or none if it has no words.
        """
        words = Words(pc.ascii_lower(texts))
        starts = lengths_to_offsets(words.counts + self.words)
        padded = np.zeros(starts[-1] + self.words, np.uint64)
        word_hashes = hash_strings(words.vocabulary, xxhash.xxh3_64_intdigest)
        padded[np.arange(len(words.codes)) + words.owners * self.words] = word_hashes[
            words.codes
        ]
        shingle_hashes = np.zeros(starts[-1], np.uint64)
        for offset in range(self.words):
            shingle_hashes ^= padded[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _ODD_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> np.uint64(32)
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        return [
            _sorted_unique(shingle_hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes are still similar."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def join_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return a set's join keys for every band that could contain it or a larger similar set.

        Buckets are 64 bits wide here to avoid collisions between unrelated sets. If at most d
        buckets differ, then by the pigeonhole principle the first q matching buckets are among the
        first d + q of both sketches, under any shared ordering. Buckets with more shingles come first
        because they are the least likely to contain only boilerplate. A key's low bits encode its band.
        """
        size, keys = len(shingles), []
        max_match_size = size * 100 // self.percent
        for band in range(
            (size - 1).bit_length(), (max_match_size - 1).bit_length() + 1
        ):
            band_max_size = 1 << band
            min_shared_keys = max(1, band_max_size >> MIN_SHARED_KEYS_SHIFT)
            # Allocate extra buckets so that empty ones, which match across unrelated sets, are not used as keys.
            num_buckets = (
                self.max_difference(band_max_size, band_max_size) + min_shared_keys
            ) * 3 // 2 + 32
            buckets = (shingles % np.uint64(num_buckets)).astype(np.intp)
            sketch = np.arange(num_buckets, dtype=np.uint64) * _ODD_MULTIPLIER
            np.bitwise_xor.at(sketch, buckets, shingles)
            ranked_buckets = np.argsort(
                -np.bincount(buckets, minlength=num_buckets), kind="stable"
            )
            prefix = ranked_buckets[
                : self.max_difference(size, min(band_max_size, max_match_size))
                + min_shared_keys
            ]
            keys.append(sketch[prefix].view(np.int64) & ~BAND_MASK | band)
        return np.concatenate(keys)

    def links(self, sets: list[np.ndarray], group_ids: np.ndarray) -> Iterator[Edge]:
        """Yield the indices and Jaccard similarity of each similar pair of sets from different groups.

        Candidates are pruned by the Hamming distance between their one-bit-per-bucket sketches,
        and the rest are verified by exact intersection.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        num_bits = (int(sizes.max()) * _BITS_PER_SHINGLE // 64 + 1) * 64
        sketches = np.stack([bit_sketch(shingles, num_bits) for shingles in sets])
        for i in range(1, len(sets)):
            candidates = np.flatnonzero(group_ids[:i] != group_ids[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[
                distances <= self.max_difference(sizes[i], sizes[candidates])
            ]:
                if group_ids[j] != group_ids[i]:
                    intersection_size = len(
                        np.intersect1d(sets[i], sets[j], assume_unique=True)
                    )
                    union_size = sizes[i] + sizes[j] - intersection_size
                    if 100 * intersection_size >= self.percent * union_size:
                        yield i, j, intersection_size / union_size

    def spanning_links(
        self, sets: list[np.ndarray], group_ids: np.ndarray
    ) -> Iterator[Edge]:
        """Yield a spanning forest of ``links``, skipping verification of already connected pairs."""
        component_ids = group_ids.copy()
        for i, j, jaccard in self.links(sets, component_ids):
            component_ids[component_ids == component_ids[i]] = component_ids[j]
            yield i, j, jaccard


def bit_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the parity of the shingle count in each of ``num_bits`` buckets, packed into 64-bit words."""
    counts = np.bincount(
        (shingles % np.uint64(num_bits)).astype(np.intp), minlength=num_bits
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def fingerprint_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set, as a row of two signed 64-bit integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8").reshape(
        -1, 2
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
