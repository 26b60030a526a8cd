"""All messages and names in this module are synthetic test data."""

import random
import textwrap

import pyarrow as pa
import pytest

from flightmart.llm.quotations import to_chat_format, link_quotations, parse_message
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import rows

QUESTION = "How do I water a cactus in winter? Mine has turned soft at the base."
ANSWER = "Hardly at all, as they rest until spring."


def make_messages_df(spark, messages):
    schema = pa.schema(
        {
            "message_id": pa.int64(),
            "text": pa.string(),
            "forum": pa.string(),
            "role": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in messages], schema)
    )


def quote_text(text):
    return textwrap.indent(text, "> ", lambda _: True)


@pytest.mark.parametrize(
    "text, own, levels",
    [
        (
            "On Monday, Kim wrote:\n\n> Sam wrote:\n>> One.\n> Two.\n\nThree.",
            "Three.",
            [2, 1, 0],
        ),
        ("Top.\r\n> > One.\r\nBetween.\r\n> Two.", "Top.\n\nBetween.", [0, 2, 0, 1]),
        ("Try:\n```\n>>> 1 + 1\n```", "Try:\n```\n>>> 1 + 1\n```", [0]),
        ("> ```\n> >>> 1 + 1\nIt is 2 > 1.", "It is 2 > 1.", [1, 0]),
        ("Kim wrote:\na fine book", "Kim wrote:\na fine book", [0]),
        (">\n> ", "", []),
    ],
)
def test_parses_quote_levels_attributions_and_code_blocks(text, own, levels):
    unquoted_text, passages = parse_message(text.encode())
    assert (unquoted_text, [level for _, level, _, _ in passages]) == (own, levels)


def test_links_rewrapped_partial_and_nested_quotes_to_parents(spark):
    messages = [
        (1, QUESTION),
        (2, f"{quote_text(textwrap.fill(QUESTION.upper(), 20))}\n{ANSWER}"),
        (
            3,
            f"Thanks!\n\nAlex wrote:\n{quote_text(quote_text(QUESTION))}\n{quote_text(ANSWER)}",
        ),
        (4, "> Mine has turned soft at the base.\nThat is rot."),
        (
            5,
            f"{quote_text(quote_text(ANSWER))}\n> This message never reached the archive.\nAgreed.",
        ),
        (6, "> Thanks! But who will answer the thing that I asked?\nNobody."),
        (7, "> A sentence that is only written later on.\nEarly."),
        (8, "A sentence that is only written later on."),
    ]
    columns = (
        "conversation_id",
        "turn",
        "message_id",
        "parent_id",
        "quote_level",
        "depth",
        "text",
    )
    assert rows(link_quotations(make_messages_df(spark, messages)), *columns) == [
        (1, 0, 1, None, None, 0, QUESTION),
        (1, 1, 2, 1, 1, 1, ANSWER),
        (1, 2, 4, 1, 1, 1, "That is rot."),
        (1, 3, 3, 2, 1, 2, "Thanks!"),
        (1, 4, 5, 2, 2, 2, "Agreed."),
        (6, 0, 6, None, None, 0, "Nobody."),
        (7, 0, 7, None, None, 0, "Early."),
        (8, 0, 8, None, None, 0, messages[-1][1]),
    ]


def test_reconstructs_random_reply_trees_with_skewed_thread_and_common_sentence(
    cramped_spark,
):
    rng = random.Random(0)
    bodies = {n: f"{prose(20, n)}\nSent from my phone." for n in range(400)}
    parents = {
        n: rng.choice([None, 0, rng.randrange(n)]) if n else None for n in bodies
    }
    texts, root_and_depth = {}, {}
    for n, parent in parents.items():
        texts[n] = (
            bodies[n] if parent is None else f"{quote_text(texts[parent])}\n{bodies[n]}"
        )
        root_and_depth[n] = (
            (n, 0)
            if parent is None
            else (root_and_depth[parent][0], root_and_depth[parent][1] + 1)
        )
    linked = link_quotations(make_messages_df(cramped_spark, texts.items())).toArrow()
    assert rows(linked, "message_id", "parent_id", "text") == [
        (n, parents[n], bodies[n]) for n in bodies
    ]
    assert [
        n for *_, n in rows(linked, "conversation_id", "turn", "message_id")
    ] == sorted(bodies, key=root_and_depth.get)


def test_shared_sentences_do_not_link_replies_to_other_threads(spark):
    footer = prose(40, "footer")
    rng = random.Random(0)
    messages = {
        1: f"{QUESTION}\n{footer}",
        2: f"Lunch is at noon.\n{footer}",
        3: f"{quote_text(QUESTION)}\n{quote_text(footer)}\n{ANSWER}",
        4: f"> Lunch is at noon.\n{quote_text(footer)}\n{ANSWER}",
        5: f"> Mine has turned soft at the base.\n{quote_text(footer)}\nThat is rot.",
    }
    messages[6] = f"{quote_text(messages[3])}\nThanks."
    parents = {1: None, 2: None, 3: 1, 4: 2, 5: 1, 6: 3}
    # In these messages, a partial quote's best match is often not the latest source of any of its sentences.
    sentence_pool = [f"This is stock sentence {'x' * n}." for n in range(1, 13)]
    bodies = {}
    for n in range(10, 70):
        quote = rng.sample(sentence_pool, 4)
        scores = [
            (sum(map(len, set(quote) & set(sentences))), candidate_id)
            for candidate_id, sentences in bodies.items()
        ]
        parents[n] = max((score for score in scores if score[0]), default=(0, None))[1]
        bodies[n] = rng.sample(sentence_pool, 5)
        messages[n] = f"{quote_text(' '.join(quote))}\n{' '.join(bodies[n])}"
    assert (
        dict(
            rows(
                link_quotations(make_messages_df(spark, messages.items())),
                "message_id",
                "parent_id",
            )
        )
        == parents
    )


def test_handles_edge_case_rows_ties_scopes_and_conflicting_columns(spark):
    long_text = prose(50_000, "long")
    reply = f"{quote_text(QUESTION)}\n{ANSWER}"
    messages = [
        (None, QUESTION),
        (1, QUESTION),
        (2, QUESTION),
        (3, QUESTION, "other"),
        (4, reply),
        (4, reply),
    ]
    messages += [(5, None), (6, ""), (7, long_text), (8, quote_text(long_text[-200:]))]
    linked_df = link_quotations(
        with_conflicting_columns(make_messages_df(spark, messages), "turn", "depth"),
        within=["forum"],
    )
    assert rows(linked_df, "message_id", "parent_id", "text") == [
        *((n, None, QUESTION) for n in (1, 2, 3)),
        (4, 2, ANSWER),
        (5, None, ""),
        (6, None, ""),
        (7, None, long_text),
        (8, 7, ""),
    ]


def test_chat_format_splits_ordered_turns_into_bounded_parts(spark):
    turns_df = spark.range(5).selectExpr(
        "7 AS conversation_id", "4 - id AS turn", "'user' AS role", "string(id) AS text"
    )
    chats_df = to_chat_format(turns_df, turns_per_part=3).select(
        "conversation_id", "part", "messages.content"
    )
    assert rows(chats_df) == [(7, 0, ["4", "3", "2"]), (7, 1, ["1", "0"])]


def test_empty_input_returns_no_conversations(spark):
    assert link_quotations(make_messages_df(spark, [])).collect() == []
