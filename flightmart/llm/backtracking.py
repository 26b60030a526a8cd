"""Linear-time byte-pair encoding (BPE) that uses backtracking instead of applying merges.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning the pair's bytes
alone would encode to the same two tokens (Berglund and van der Merwe, 2023). That sequence is unique, so the encoder
greedily picks the longest token compatible with the previous one and backtracks when there is none.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from ahocorasick import Automaton

_NONE, _END = -1, -2
_MAX_CACHED_PAIRS = 250_000


class BacktrackingEncoder:
    """BPE encoder that processes the bytes of one piece of text at a time.

    `vocab` maps each token, including single bytes, to its id. `merges` lists the token pairs in priority order.
    Both represent each byte as the Latin-1 character with the same code point.
    """

    def __init__(
        self, vocab: Mapping[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        # Reserve a sentinel id for the start of a piece. It appears in no merge, so any token may follow it.
        self._start = max(vocab.values()) + 1
        self._count = self._start + 1
        self._lengths, self._ranks = [1] * self._count, [_NONE] * self._count
        self._lefts, self._rights, self._shorter = (
            [_NONE] * self._count for _ in range(3)
        )
        self._byte_tokens = [vocab[chr(byte)] for byte in range(256)]
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, dict[int, bool]] = defaultdict(dict)
        self._known_pairs = 0

        # Skip merges whose parts can never be adjacent, since their tokens never appear in an encoding.
        reachable = {chr(byte): vocab[chr(byte)] for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right])
            ):
                token = reachable[left + right] = vocab[left + right]
                self._lengths[token], self._ranks[token] = len(left + right), rank
                self._lefts[token], self._rights[token] = (
                    reachable[left],
                    reachable[right],
                )
                self._merge_ranks[reachable[left] * self._count + reachable[right]] = (
                    rank
                )

        self._matcher = Automaton()
        for text, token in reachable.items():
            if len(text) > 1 or not self._merge_ranks:
                self._matcher.add_word(text, token)
            prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), _NONE
            )
        self._matcher.make_automaton()

    def encode(self, piece: bytes) -> list[int]:
        lengths = self._lengths
        next_prefix = self._shorter
        pair_cache = self._compatible
        # Find the longest token at each position. Matches are ordered by end offset, so longer ones overwrite shorter.
        longest_match: list[int | None] = [
            *map(self._byte_tokens.__getitem__, piece),
            _END,
        ]
        for last_byte, token in self._matcher.iter(piece.decode("latin-1")):
            longest_match[last_byte + 1 - lengths[token]] = token

        tokens = []
        previous = self._start
        position = 0
        token = longest_match[0]
        while token != _END:
            end = position + lengths[token]
            is_valid = longest_match[end] is not None and pair_cache[previous].get(
                token
            )
            if is_valid or (is_valid is None and self._learn(previous, token)):
                tokens.append(token)
                previous = token
                position = end
                token = longest_match[end]
                continue
            while (token := next_prefix[token]) == _NONE:
                # No valid token starts here. Backtrack, and mark the position so it is never retried.
                longest_match[position], token = None, tokens.pop()
                previous = tokens[-1] if tokens else self._start
                position = position - lengths[token]
        return tokens

    def _learn(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility. The cache is filled lazily because there are billions of pairs."""
        self._known_pairs += 1
        if self._known_pairs % _MAX_CACHED_PAIRS == 0:
            self._compatible.clear()
        is_compatible = self._compatible[left][right] = self._stay_apart(left, right)
        return is_compatible

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge across their boundary takes priority.

        Undoes the merges at the boundary in reverse order. Equal-rank merges apply left to right, so a cross-boundary
        merge wins a tie only against the right token.
        """
        ranks, rank_limit = self._ranks, math.inf
        while self._merge_ranks.get(left * self._count + right, math.inf) >= rank_limit:
            if ranks[left] > ranks[right]:
                rank_limit, left = ranks[left], self._rights[left]
            elif ranks[right] != _NONE:
                rank_limit = ranks[right] + 1
                right = self._lefts[right]
            else:
                return True
        return False
