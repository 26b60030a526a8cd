"""Executor-side near-duplicate detection: building and comparing shingle sets, MinHash bands and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit of a bitmap for each MinHash sample. Samples that two
texts share cancel in the XOR of their bitmaps, so its population count measures only what differs. For similar texts,
this is far more precise than comparing the same number of bits from the samples themselves.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from flightmart.llm.hashing import MIXER, gram_hashes, word_hashes

SAMPLES = 512
SKETCH_BITS = 1024

_SAMPLE_SEEDS = word_hashes([b"sample %d" % index for index in range(SAMPLES)])
_PERMUTATIONS = _SAMPLE_SEEDS.astype(np.uint32) | 1

# Limit the size of the temporary arrays allocated in each step.
_SHINGLE_BATCH_SIZE = 128
_SKETCH_BATCH_SIZE = 4
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are near-duplicates if the Jaccard similarity of their shingle sets is at least `min_percent` percent.

    Shingles are n-grams of `shingle_words` words, split on ASCII whitespace with A-Z lowercased; a shorter text forms
    a single shingle. They are compared by their 64-bit hashes.

    A pair becomes a candidate if it matches in any of `bands` LSH bands of `band_samples` MinHash samples. It is pruned
    if its sketch distance is over `sketch_margin` standard deviations above that expected at the threshold. With the
    defaults, these two steps miss fewer than one in a million pairs at exactly 80 percent, and far fewer above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 48
    band_samples: int = 6
    sketch_margin: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.bands * self.band_samples <= SAMPLES:
            raise ValueError(f"the bands must use between 1 and {SAMPLES} samples")
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must lie between 1 and 100 percent"
            )

    def shingle_set(self, text: bytes) -> bytes:
        """Return the distinct shingle hashes in ascending order, eight bytes each."""
        words = word_hashes(text.lower().split())
        if not len(words):
            return b""
        shingles = np.sort(gram_hashes(words, min(self.shingle_words, len(words))))
        return shingles[np.append(True, shingles[1:] != shingles[:-1])].tobytes()

    def fingerprint(
        self, text: bytes
    ) -> tuple[int, bytes | None, np.ndarray | None, bytes | None]:
        """Return the shingle set's size, digest, band keys and odd sketch."""
        shingles = self.shingle_set(text)
        if not shingles:
            return 0, None, None, None
        signature = _min_hashes(np.frombuffer(shingles, np.uint64))
        band_keys = (
            signature[: self.bands * self.band_samples]
            .reshape(self.bands, -1)
            .sum(axis=1)
        )
        flips = np.bincount(
            (signature >> 32).astype(np.intp) % SKETCH_BITS, minlength=SKETCH_BITS
        )
        return (
            len(shingles) // 8,
            xxh3_128_digest(shingles),
            band_keys.view(np.int64),
            np.packbits(flips & 1).tobytes(),
        )

    def max_sketch_distance(self) -> float:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        similarity = self.min_percent / 100
        flips = 2 * SAMPLES * (1 - similarity)
        parity_bias = math.exp(-2 * flips / SKETCH_BITS)
        sampling_variance = 4 * SAMPLES * similarity * (1 - similarity) * parity_bias**2
        collision_variance = (
            SKETCH_BITS / 4 * (1 - parity_bias**2) - flips * parity_bias**2
        )
        return SKETCH_BITS / 2 * (1 - parity_bias) + self.sketch_margin * math.sqrt(
            sampling_variance + collision_variance
        )

    def compare_sketches(self, sketches: Sequence[bytes]) -> np.ndarray:
        """Return a pairwise boolean matrix marking odd sketches whose texts may be near-duplicates."""
        # Store one bitmap per column: adding the counts row by row is twice as fast as summing within rows.
        bitmaps = (
            np.frombuffer(b"".join(sketches), np.uint64)
            .reshape(len(sketches), -1)
            .T.copy()
        )
        batches = (
            bitmaps[:, start : start + _SKETCH_BATCH_SIZE]
            for start in range(0, len(sketches), _SKETCH_BATCH_SIZE)
        )
        distances = [
            np.bitwise_count(batch[..., None] ^ bitmaps[:, None]).sum(
                0, dtype=np.uint16
            )
            for batch in batches
        ]
        return np.concatenate(distances) <= int(self.max_sketch_distance())

    def compare_sets(self, shingle_sets: Sequence[bytes]) -> np.ndarray:
        """Return a pairwise boolean matrix marking full shingle sets that meet the Jaccard threshold."""
        sizes = np.array([len(shingles) // 8 for shingles in shingle_sets])
        intersections = _intersection_sizes(
            np.frombuffer(b"".join(shingle_sets), np.uint64), sizes
        )
        return (
            100 + self.min_percent
        ) * intersections >= self.min_percent * np.add.outer(sizes, sizes)


def estimate_similarity(left: bytes, right: bytes) -> float:
    """Estimate the Jaccard similarity from two odd sketches."""
    distance = (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()
    if 2 * distance >= SKETCH_BITS:
        return 0.0
    return max(
        1 + SKETCH_BITS / (4 * SAMPLES) * math.log(1 - 2 * distance / SKETCH_BITS), 0.0
    )


def _min_hashes(shingles: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum under each permutation, hashed with that permutation's seed."""
    values = (shingles >> 32).astype(np.uint32) | 1
    minima = np.full(SAMPLES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (values[start : start + _SHINGLE_BATCH_SIZE, None] * _PERMUTATIONS).min(
                axis=0
            ),
            out=minima,
        )
    mixed = (minima ^ _SAMPLE_SEEDS) * MIXER
    return (mixed ^ mixed >> 32) * MIXER


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Multiply the set-shingle incidence matrix by its transpose, skipping shingles that occur in only one set."""
    _, shingle_ids, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    entry_mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(sizes)), sizes)[entry_mask]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]]
    intersections = np.zeros((len(sizes), len(sizes)))
    column_count = int(is_shared.sum())
    block_width = max(_MATRIX_CELLS // len(sizes), 1)
    for start in range(0, column_count, block_width):
        in_block = (columns >= start) & (columns < start + block_width)
        matrix = np.zeros(
            (len(sizes), min(block_width, column_count - start)), np.float32
        )
        matrix[rows[in_block], columns[in_block] - start] = 1
        intersections += matrix @ matrix.T
    np.fill_diagonal(intersections, sizes)
    return intersections
