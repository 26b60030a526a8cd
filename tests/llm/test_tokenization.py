import hashlib
import os
import random
import struct
from itertools import pairwise, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm.backtracking import BacktrackingEncoder
from flightmart.llm.queries import (
    VOCABULARY_FILE,
    load_corpus_vocabulary,
    token_digests,
)
from flightmart.llm.tokenization import decode_tokens, encode_texts, load_vocabulary
from tests.llm.corpora import (
    assert_preserves_extra_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import rows

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 'sSdt0٣²éñ中😀𝐀.=-",
    "  ",
    "'ll",
    "'re",
    " the",
    "ing",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_corpus_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def apply_merges_in_order(piece, merges):
    symbols = list(piece)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        _, index = min(candidates)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    symbols = ["a", "b"]
    merges = []
    while len(merges) < 14:
        pair = (rng.choice(symbols), rng.choice(symbols))
        if "".join(pair) not in symbols and len("".join(pair)) < 7:
            merges.append(pair)
            symbols.append("".join(pair))
    token_to_id = {
        token: token_id
        for token_id, token in enumerate([*symbols[:1:-1], *map(chr, range(256))])
    }
    encoder = BacktrackingEncoder(token_to_id, merges)
    for piece in (
        "".join(letters)
        for length in range(10)
        for letters in product("ab", repeat=length)
    ):
        assert encoder.encode(piece.encode()) == [
            token_to_id[token] for token in apply_merges_in_order(piece, merges)
        ]


@settings(deadline=None, database=None, max_examples=500)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, library, text
):
    ids = vocabulary.encode(text.encode())
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == text


def test_character_classes_match_reference_tokenizer_in_all_unicode_planes(
    vocabulary, library
):
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in [*range(0xD800), *range(0xE000, 0x110000, 29)]
    )
    assert (
        vocabulary.encode(text.encode()).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(90, 260) | st.integers(0, 51_000)))
def test_decoding_matches_reference_tokenizer(vocabulary, library, ids):
    assert vocabulary.decode(np.array(ids)) == library.decode(
        ids, skip_special_tokens=False
    )


def test_digests_match_reference_tokenizer(spark, corpus, library):
    expected = []
    for doc_id, text in rows(
        pq.read_table(f"{corpus}/documents.parquet"), "doc_id", "text"
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert rows(token_digests(spark, corpus)) == expected


def test_handles_edge_case_rows_and_conflicting_columns(spark, vocabulary, library):
    texts = [
        (None, "a"),
        (1, None),
        (2, ""),
        (3, "b"),
        (3, "b"),
        (4, "ab" * 100_000),
        (5, "-" * 100_001),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded_text"
    )
    decoded_df = decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    assert rows(decoded_df, "doc_id", "decoded_text", "token_ids") == [
        (doc_id, text or "", library.encode(text or "").ids) for doc_id, text in texts
    ]
    assert_preserves_extra_columns(decoded_df)


def test_query_plan_encodes_once_when_token_ids_are_reused(spark, awkward, capsys):
    token_digests(spark, awkward).explain()
    assert capsys.readouterr().out.count("encode(") == 1


def test_null_and_unknown_ids_are_skipped(spark, vocabulary):
    encoded_df = spark.sql(
        "VALUES (array(64, NULL, -1, 99999, 65)), (NULL) AS (token_ids)"
    )
    assert rows(decode_tokens(encoded_df, vocabulary), "decoded_text") == [
        (None,),
        ("ab",),
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
