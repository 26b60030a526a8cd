"""Word and n-gram hashing functions that run on executors."""

from collections.abc import Collection

import numpy as np
from xxhash import xxh3_64_intdigest

# The 64-bit golden ratio constant. It is odd, so multiplying by it loses no bits.
MIXER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the rolling hash of each n-gram of word hashes, or an empty array if there are too few words."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, ngram_size):
        ngrams = ngrams * MIXER + hashes[offset : offset + count]
    return ngrams
