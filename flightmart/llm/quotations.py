"""Reconstruct conversation threads from messages that quote each other, such as emails and forum posts."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from flightmart.folders import ScratchDir, materialize
from flightmart.llm.documents import batched_udf, text_bytes
from flightmart.llm.graphs import find_tree_roots
from flightmart.llm.skew import many_to_one_join
from flightmart.operators.joins import many_to_many_join
from flightmart.operators.sequences import Sequences

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)+ ?|")
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|said|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
_SENTENCE_BOUNDARY = re.compile(r"(?<=[.!?]) ")
_CODE_FENCE = "```"

_PARSED_SCHEMA = "text string, passages array<struct<passage: bigint, level: int, size: int, level_size: int>>"
_QUOTE_KEY = ["message_id", "level"]


def link_quotations(
    messages: DataFrame, within: Sequence[str] = (), min_match_chars: int = 20
) -> DataFrame:
    """Thread messages (`message_id`, `role`, `text`) into conversations by what they quote, and strip the quotes.

    Ids must increase in send order. Each quote level is matched against earlier messages with the same values in the
    `within` columns, such as a mailing list, ignoring case and line wrapping. Its source is the message whose unquoted
    text matches it in full, preferably one that also has the same nested quotes. Otherwise, it is the message whose
    unquoted text has the largest sentence overlap by length, which must reach `min_match_chars` or cover the whole
    quote. Ties go to the latest message. A message's parent is the source of its shallowest matched quote, so replies
    to a message missing from the archive are linked to the conversation through their nested quotes.

    Returns one row per message: `conversation_id` (the root message's id), `turn` (zero-based, ordered by depth and
    then id, so every reply follows its parent), `message_id`, `parent_id`, `quote_level`, `depth`, `role` and `text`.
    A conversation never has to fit in a single task, regardless of its length.

    Null or empty text produces an empty turn, and a message with no matched quote starts a conversation. Text is never
    truncated. Rows with a null id are dropped. Rows with the same id are merged into one message, with all their
    quotes and the text that sorts last. Other columns are ignored, and empty input returns no rows.
    """
    parse_udf = batched_udf(parse_message, _PARSED_SCHEMA)
    scope = xxhash64(lit(0), *within).alias("scope")
    valid_messages = messages.filter(isnotnull("message_id"))
    parsed = materialize(
        valid_messages.select(
            "message_id", "role", scope, parse_udf(text_bytes()).alias("parsed")
        )
    )
    with ScratchDir(messages.sparkSession) as scratch:
        parents = _find_parent_messages(parsed, min_match_chars, scratch)
        roots = find_tree_roots(
            parents.selectExpr("message_id AS node", "parent_id AS parent"), scratch
        )
        linked_messages = (
            parsed.select("message_id")
            .distinct()
            .join(parents, "message_id", "left")
            .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
            .withColumns(
                {
                    "conversation_id": coalesce("root", "message_id"),
                    "depth": zeroifnull("depth"),
                }
            )
        )
        threads = Sequences.of(
            scratch.materialize(linked_messages),
            "conversation_id",
            ["depth", "message_id"],
        )
        turns = materialize(threads.with_position("position").rows())
    bodies = parsed.groupBy("message_id").agg(
        expr("max(struct(parsed.text, role)) AS body")
    )
    return bodies.join(turns.hint("merge"), "message_id").selectExpr(
        "conversation_id",
        "position - 1 AS turn",
        "message_id",
        "parent_id",
        "quote_level",
        "depth",
        "body.role",
        "body.text",
    )


def to_chat_format(turns: DataFrame, turns_per_part: int = 64) -> DataFrame:
    """Aggregate linked turns into the `messages` arrays of `role` and `content` that chat templates expect.

    Long conversations are split across rows with a zero-based `part`, which bounds row size without dropping turns.
    """
    parts = turns.groupBy("conversation_id", expr(f"turn div {turns_per_part} AS part"))
    sorted_turns_sql = "sort_array(collect_list(struct(turn, struct(role, text AS content) AS message)))"
    return parts.agg(expr(f"{sorted_turns_sql}.message AS messages"))


def parse_message(text: bytes) -> tuple[str, list[tuple[int, int, int, int]]]:
    """Return the unquoted text and, for each sentence, its hash, quote level, length and its level's total length."""
    lines = _drop_attributions(_parse_quote_levels(text.decode(errors="replace")))
    sentences: dict[tuple[str, int], None] = {}
    unquoted_blocks = []
    for level, block in groupby(lines, itemgetter(0)):
        passage = "\n".join(line for _, line in block)
        if passage.strip():
            normalized = " ".join(passage.casefold().split())
            sentences.update(
                {
                    (sentence, level): None
                    for sentence in _SENTENCE_BOUNDARY.split(normalized)
                }
            )
            if level == 0:
                unquoted_blocks.append(passage.strip("\n"))
    level_sizes: Counter[int] = Counter()
    for sentence, level in sentences:
        level_sizes[level] += len(sentence)
    return "\n\n".join(unquoted_blocks), [
        (
            xxh3_64_intdigest(sentence.encode()) - 2**63,
            level,
            len(sentence),
            level_sizes[level],
        )
        for sentence, level in sentences
    ]


def _parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content. Inside fenced code, extra > characters are code, not quote marks."""
    lines, fence_level = [], None
    for line in text.replace("\r\n", "\n").split("\n"):
        quote_prefix = _QUOTE_MARKS.match(line).group()
        level = quote_prefix.count(">")
        content = line[len(quote_prefix) :]
        if fence_level is not None and level > fence_level:
            level = fence_level
            content = line.split(">", fence_level)[-1]
        elif level != fence_level:
            fence_level = None
        if content.lstrip().startswith(_CODE_FENCE) and content.count(_CODE_FENCE) == 1:
            fence_level = level if fence_level is None else None
        lines.append((level, content))
    return lines


def _drop_attributions(lines: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Drop lines such as "On Monday, Kim wrote:" that introduce a deeper quote."""
    filtered_lines, next_level = [], 0
    for level, line in reversed(lines):
        if not (next_level > level and _ATTRIBUTION.search(line)):
            filtered_lines.append((level, line))
        if line.strip():
            next_level = level
    return filtered_lines[::-1]


def _find_parent_messages(
    parsed: DataFrame, min_match_chars: int, scratch: ScratchDir
) -> DataFrame:
    sources = scratch.materialize(_find_full_quote_sources(parsed))
    sentences = parsed.select(
        "message_id", "scope", inline("parsed.passages")
    ).selectExpr(
        "xxhash64(scope, passage) AS passage",
        "message_id",
        "level",
        "size",
        "level_size",
    )
    unmatched = scratch.materialize(
        sentences.filter("level > 0")
        .join(
            sources.selectExpr("message_id", "level AS settled"), "message_id", "left"
        )
        .filter("settled IS NULL OR level < settled")
        .groupBy(*_QUOTE_KEY, "passage", "size")
        .agg(least(F.max("level_size"), lit(min_match_chars)).alias("needed"))
    )
    if not unmatched.isEmpty():
        all_sources = sources.unionByName(
            _find_partial_quote_sources(
                unmatched, sentences.filter("level = 0"), scratch
            )
        )
        shallowest = all_sources.groupBy("message_id").agg(
            expr("min(struct(level, original)) AS best")
        )
        sources = scratch.materialize(shallowest.select("message_id", "best.*"))
    return sources.selectExpr(
        "message_id", "original AS parent_id", "level AS quote_level"
    )


def _find_full_quote_sources(parsed: DataFrame) -> DataFrame:
    """Find each message's shallowest `level` that fully matches the unquoted text of an earlier `original` message."""
    levels = parsed.withColumn(
        "levels", expr("sort_array(array_distinct(parsed.passages.level))")
    ).selectExpr(
        "message_id",
        "scope",
        "get(levels, 0) = 0 AS has_text",
        "transform(levels, l -> xxhash64(filter(parsed.passages, p -> p.level = l).passage)) AS hashes",
        "levels",
    )
    # Index each message's text with its quotes up to each depth. Look up each quote with and without its nested quotes.
    match_keys = expr("""inline(array_distinct(array(
            struct(true AS own, slice(hashes, 1, n + 1) AS run),
            struct(false AS own, slice(hashes, n + 1, 1) AS run),
            struct(false AS own, slice(hashes, n + 1, size(hashes)) AS run))))""")
    occurrences = (
        levels.selectExpr("*", "posexplode(levels) AS (n, level)")
        .select(*_QUOTE_KEY, "scope", "has_text", match_keys)
        .filter("if(own, has_text, level > 0)")
        .selectExpr(
            *_QUOTE_KEY,
            "own",
            "xxhash64(scope, run) AS passage",
            "size(run) AS nesting",
        )
    )
    return (
        _with_latest_source_message(occurrences)
        .rows()
        .filter("NOT own AND latest IS NOT NULL")
        .groupBy("message_id")
        .agg(expr("max(struct(-level AS nearness, nesting, latest)) AS best"))
        .selectExpr("message_id", "-best.nearness AS level", "best.latest AS original")
    )


def _find_partial_quote_sources(
    quotes: DataFrame, unquoted_sentences: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """For each quote, find the earlier message (`original`) with the largest sentence overlap.

    Two likely candidates are scored first. Other messages containing a sentence are scored only if that sentence and
    the quote's more frequent ones together could outscore both, so a shared footer rarely causes a large join fan-out.
    """
    matches = many_to_one_join(
        unquoted_sentences,
        quotes.select("passage").distinct(),
        ["passage"],
        "left_semi",
    )
    sources = scratch.materialize(matches.select("passage", "message_id").distinct())
    source_index = sources.withColumnRenamed("message_id", "original")
    occurrences = quotes.selectExpr("*", "false AS own").unionByName(
        sources.selectExpr("*", "true AS own"), True
    )
    with_counts = _with_latest_source_message(occurrences).with_length("uses").rows()
    matched_quotes = scratch.materialize(
        with_counts.filter("NOT own AND latest IS NOT NULL")
    )

    def select_best_source(candidates: DataFrame) -> DataFrame:
        return (
            candidates.select(*_QUOTE_KEY, "original")
            .distinct()
            .join(matched_quotes, _QUOTE_KEY)
            .join(source_index, ["passage", "original"], "left_semi")
            .groupBy(*_QUOTE_KEY, "original")
            .agg(F.sum("size").alias("matched"), F.max("needed").alias("needed"))
            .filter("matched >= needed")
            .groupBy(*_QUOTE_KEY)
            .agg(expr("max(struct(matched, original)) AS best"))
        )

    votes = matched_quotes.groupBy(*_QUOTE_KEY, "latest").agg(
        F.sum("size").alias("votes"), F.min("uses").alias("uses")
    )
    seed_ids = expr(
        "array(max_by(latest, struct(votes, latest)), min_by(latest, struct(uses, latest))) AS likely"
    )
    seed_candidates = (
        votes.groupBy(*_QUOTE_KEY)
        .agg(seed_ids)
        .withColumn("original", explode("likely"))
    )
    best_seeds = scratch.materialize(select_best_source(seed_candidates))

    # Upper bound for pruning: a message whose rarest matching sentence is this one matches at most this and the more
    # frequent sentences. If it contains them all, its id cannot exceed the latest source id of any of them.
    by_frequency = Window.partitionBy(*_QUOTE_KEY).orderBy(desc("uses"), "passage")
    upper_bound = struct(
        F.sum("size").over(by_frequency).alias("matched"),
        F.min("latest").over(by_frequency).alias("original"),
    )
    with_bounds = matched_quotes.withColumn("bound", upper_bound).join(
        best_seeds, _QUOTE_KEY, "left"
    )
    eligible_sentences = with_bounds.filter(
        "bound.matched >= needed AND (best IS NULL OR bound > best)"
    )
    probes = scratch.materialize(eligible_sentences.select(*_QUOTE_KEY, "passage"))
    hits = many_to_many_join(
        probes,
        source_index,
        ["passage"],
        "message_id",
        "original",
        expr("original < message_id"),
    )
    candidates = hits.select(*_QUOTE_KEY, "original").union(
        best_seeds.select(*_QUOTE_KEY, "best.original")
    )
    return select_best_source(candidates).select(*_QUOTE_KEY, "best.original")


def _with_latest_source_message(occurrences: DataFrame) -> Sequences:
    # A running max over each passage's occurrences matches a quote to one source, however many messages contain it.
    ordered = Sequences.of(occurrences, "passage", ["message_id", "own", "level"])
    return ordered.with_earlier_max("latest", when(col("own"), col("message_id")))
