"""Encode text to token ids with a byte-level BPE vocabulary, and decode ids back to text."""

import json
import re
from array import array
from collections.abc import Mapping
from functools import cache
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from flightmart.llm.backtracking import BacktrackingEncoder
from flightmart.llm.documents import (
    batched_udf,
    temp_column_name,
    text_bytes,
    with_struct_fields,
)
from flightmart.operators.frames import with_columns_once

# Byte-level BPE pre-tokenization regex, with placeholders for the letter, number and whitespace character classes.
_PRETOKEN_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}

# Bytes that map to their own code point in vocabulary files. The rest map to consecutive code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_BASIC_PLANE, _ALL_PLANES = 0x10000, 0x110000
_MAX_CACHED_PRETOKENS = 400_000
_MAX_CACHED_PRETOKEN_LENGTH = 40


class _PretokenCache(dict):
    """Cache of packed token ids by pre-token, populated on first lookup."""

    def __init__(self, encoder: BacktrackingEncoder) -> None:
        self.encoder = encoder

    def __missing__(self, pretoken: str) -> bytes:
        ids = array("i", self.encoder.encode(pretoken.encode())).tobytes()
        if len(self) >= _MAX_CACHED_PRETOKENS:
            self.clear()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            self[pretoken] = ids
        return ids


class Vocabulary:
    """Tokenizer state that a task needs to encode and decode. Create one with `load_vocabulary`."""

    def __init__(
        self,
        encoder: BacktrackingEncoder,
        id_to_bytes: Mapping[int, bytes],
        special_tokens: Mapping[str, int],
        pretoken_patterns: tuple[re.Pattern, re.Pattern],
    ) -> None:
        self._known = _PretokenCache(encoder)
        self._basic_pieces, self._any_pieces = pretoken_patterns
        self._special_ids = {
            text: array("i", [token_id]).tobytes()
            for text, token_id in special_tokens.items()
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        self._spellings = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = np.cumsum([0, *map(len, token_bytes)])

    def encode(self, text: bytes) -> np.ndarray:
        # Character classes match several times faster without the supplementary planes (four-byte UTF-8 characters).
        pattern = (
            self._any_pieces
            if np.frombuffer(text, np.uint8).max(initial=0) >= 0xF0
            else self._basic_pieces
        )
        packed_ids = []
        for i, part in enumerate(self._special.split(text.decode(errors="replace"))):
            packed_ids += (
                [self._special_ids[part]]
                if i % 2
                else map(self._known.__getitem__, pattern.findall(part))
            )
        return np.frombuffer(b"".join(packed_ids), np.int32)

    def decode(self, ids: np.ndarray | None) -> str | None:
        """Decode token ids to text, using the offset table to look up each token's bytes."""
        if ids is None:
            return None
        ids = ids[(ids >= 0) & (ids < len(self._offsets) - 1)].astype(np.intp)
        ends = self._offsets[ids + 1]
        lengths = ends - self._offsets[ids]
        shifts = np.repeat(ends - np.cumsum(lengths), lengths)
        return (
            self._spellings.take(shifts + np.arange(len(shifts)))
            .tobytes()
            .decode(errors="replace")
        )


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, matching the tokenizers library's output without truncation, padding or added tokens.

    Special token strings in the text are encoded as those tokens. Null or empty text produces no ids, and text of any
    length is encoded in full. Invalid UTF-8 is treated as U+FFFD. Rows are independent, so null ids and duplicate rows
    need no special handling. Other columns pass through, except an existing `token_ids`. Empty input returns no rows.
    """
    # Encode in a separate step; otherwise Spark would re-encode for every Python UDF that reads the ids.
    ids_col = temp_column_name()
    encoded = with_columns_once(
        documents, {ids_col: batched_udf(vocabulary.encode, "array<int>")(text_bytes())}
    )
    return encoded.withColumn("token_ids", encoded[ids_col]).drop(ids_col)


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded_text` by decoding `token_ids`, including special tokens.

    Null and unknown ids are skipped, a null array decodes to null, and invalid UTF-8 is replaced with U+FFFD.
    """
    return encoded.withColumn(
        "decoded_text", batched_udf(vocabulary.decode, "string")("token_ids")
    )


def encode_and_check(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like `encode_texts`, but also add `round_trips` (whether the ids decode to the text) in the same UDF call."""

    def check_round_trip(text: bytes) -> tuple[np.ndarray, bool]:
        ids = vocabulary.encode(text)
        return ids, vocabulary.decode(ids).encode() == text

    return with_struct_fields(
        documents,
        batched_udf(check_round_trip, "token_ids array<int>, round_trips boolean")(
            text_bytes()
        ),
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE file in the tokenizers library's format. Executors do not need a copy of the file."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _require_plain_byte_level(config)
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(remapped_bytes)}
    special_tokens = {added["content"]: added["id"] for added in config["added_tokens"]}
    vocab = {
        text.translate(byte_decoder): token_id
        for text, token_id in config["model"]["vocab"].items()
    }
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    encoder = BacktrackingEncoder(
        vocab, [tuple(part.translate(byte_decoder) for part in pair) for pair in merges]
    )
    id_to_bytes = {token_id: text.encode() for text, token_id in special_tokens.items()}
    id_to_bytes |= {
        token_id: text.encode("latin-1")
        for text, token_id in vocab.items()
        if token_id not in id_to_bytes
    }
    return Vocabulary(
        encoder,
        id_to_bytes,
        special_tokens,
        (
            _compile_pretoken_pattern(_BASIC_PLANE),
            _compile_pretoken_pattern(_ALL_PLANES),
        ),
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            added[name]
            for added in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


@cache
def _compile_pretoken_pattern(code_points: int) -> re.Pattern:
    """Compile the pattern with the tokenizers library's character classes, as Unicode versions vary by regex engine."""
    alphabet = "".join(map(chr, [*range(0xD800), *range(0xE000, code_points)]))
    char_classes = {}
    for name, pattern in _CHAR_CLASSES.items():
        matched = np.frombuffer(
            Replace(Regex(f"[^{pattern}]+"), "")
            .normalize_str(alphabet)
            .encode("utf-32-le"),
            "<u4",
        )
        runs = np.split(matched, np.flatnonzero(np.diff(matched) > 1) + 1)
        char_classes[name] = "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
    return re.compile(_PRETOKEN_PATTERN.format(**char_classes))
