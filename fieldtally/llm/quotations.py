"""Reconstruct chats from email or forum messages that quote each other. Uses only built-in Spark functions.

1. Split each message by quote level. Level zero, without "... wrote:" attribution lines, is its original text.
2. Split each level into sentences and hash them, ignoring case, punctuation and whitespace. This matches quotes
   even when they were trimmed, rewrapped or answered inline.
3. Join each quoted sentence to the latest earlier message that contains it as original text. This yields one
   candidate per sentence, even for common sentences such as "Thanks".
4. If a candidate contains the whole quote, it is the source. Otherwise use the quote's rarer sentences to find all
   earlier messages that could match as much as the best candidate, and score them against the whole quote.
5. The parent is the message that best matches the shallowest quote, with ties going to the latest. Pointer jumping
   then finds each message's root and depth in a logarithmic number of joins.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldtally.llm.columns import text_column
from fieldtally.operators.frames import evaluate_once, union_by_name
from fieldtally.operators.joins import lookup_join
from fieldtally.operators.ordering import number_rows
from fieldtally.sources.scratch import materialize

MIN_QUOTED_SHARE = 0.3
TURNS_PER_PART = 64

_QUOTE_KEY = ["number", "level"]
_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
_ATTRIBUTION_PATTERN = r"(?md)^(?:>[> \t]*+)?.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió) ?:[ \t]*\n(?=\s*+>)"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|(?<=[。！？])|\n\s*\n"


def link_replies(
    messages: DataFrame, min_quoted_share: float = MIN_QUOTED_SHARE
) -> DataFrame:
    """Return each ``message_id`` with its ``role``, its unquoted ``text``, and its position in the reply tree.

    Also requires ``sent_at``, of any orderable type; nulls sort first, and ids break ties. ``parent_id`` is the
    message being replied to, which must match at least ``min_quoted_share`` of the characters of a quote level. If
    the source of one level is missing, the next is tried. ``conversation_id`` is the id of the root message,
    ``depth`` is the distance to it, and ``position`` is the zero-based index in the conversation, by depth then time.

    Input rows are deduplicated. A message with no matched quote, such as one with null or empty text, starts a
    conversation. Null and duplicate ids are passed through and do not affect linking. Other columns are ignored.
    """
    return _thread_messages(messages, min_quoted_share).drop("root")


def build_chats(
    messages: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    min_quoted_share: float = MIN_QUOTED_SHARE,
) -> DataFrame:
    """Group :func:`link_replies` output into rows of ``conversation_id``, ``part``, ``n_turns`` and ordered ``turns``.

    Long conversations are split into multiple parts to bound row size. Empty input produces no rows.
    """
    turn = struct("position", "message_id", "parent_id", "role", "text")
    return (
        _thread_messages(messages, min_quoted_share)
        .groupBy(
            "root",
            "conversation_id",
            floor(col("position") / turns_per_part).alias("part"),
        )
        .agg(count("*").alias("n_turns"), sort_array(collect_list(turn)).alias("turns"))
        .drop("root")
    )


def _thread_messages(messages: DataFrame, min_quoted_share: float) -> DataFrame:
    deduplicated = messages.select(
        "sent_at", "message_id", "role", text_column(messages)
    ).distinct()
    numbered = number_rows(deduplicated, "number", deduplicated.columns, start=0)
    parsed = evaluate_once(numbered, lines=_parse_lines(col("text")))
    sentences = materialize(_extract_sentences(parsed), "sentences")
    parents = materialize(
        _find_parents(sentences, math.isqrt(numbered.count()) + 1, min_quoted_share),
        "parents",
    )

    ids = numbered.select("number", "message_id")
    tree = _with_roots(ids.select("number").join(parents, "number", "left"))
    ordered = number_rows(tree, "place", ["root", "depth", "number"])
    roots = ordered.filter("depth = 0").join(ids, "number")
    roots = roots.select(
        "root",
        col("message_id").alias("conversation_id"),
        col("place").alias("first_place"),
    )
    threaded = lookup_join(ordered, roots, ["root"])
    threaded = lookup_join(
        threaded,
        ids.toDF("parent", "parent_id"),
        ["parent"],
        "left",
        sample_from=ordered,
    )
    original_text = btrim(
        regexp_replace(_text_at_quote_level(col("lines"), lit(0)), r"\n{3,}", "\n\n"),
        lit(" \t\n"),
    )
    return threaded.join(
        parsed.select("number", "message_id", "role", original_text.alias("text")),
        "number",
    ).select(
        "root",
        "conversation_id",
        (col("place") - col("first_place")).alias("position"),
        "depth",
        "message_id",
        "parent_id",
        "role",
        "text",
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and ``body``."""

    def parse_line(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return struct(
            level.alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    return transform(
        split(
            regexp_replace(
                regexp_replace(text, r"\r\n?", "\n"), _ATTRIBUTION_PATTERN, ""
            ),
            "\n",
        ),
        parse_line,
    )


def _text_at_quote_level(lines: Column, level: Column) -> Column:
    """Return the text at one quote level, replacing lines at other levels with empty lines."""
    return array_join(
        transform(
            lines, lambda line: when(line.level == level, line.body).otherwise("")
        ),
        "\n",
    )


def _extract_sentences(parsed: DataFrame) -> DataFrame:
    """Return the ``digest`` and length (``chars``) of each distinct sentence per message and quote ``level``."""

    def hash_sentences(level: Column) -> Column:
        def to_sentence_struct(sentence: Column) -> Column:
            digest = xxhash64(sentence)
            n_chars = length(sentence)
            return struct(
                level.alias("level"), digest.alias("digest"), n_chars.alias("chars")
            )

        sentences = split(
            lower(_text_at_quote_level(col("lines"), level)), _SENTENCE_END_PATTERN
        )
        normalized = transform(
            sentences, lambda sentence: regexp_replace(sentence, r"[^\p{L}\p{N}]+", "")
        )
        return transform(
            array_remove(array_distinct(normalized), ""), to_sentence_struct
        )

    return parsed.select(
        "number",
        inline(flatten(transform(array_distinct("lines.level"), hash_sentences))),
    )


def _find_parents(
    sentences: DataFrame, messages_per_period: int, min_quoted_share: float
) -> DataFrame:
    """Return the ``parent`` of each message ``number`` that has one.

    Among the latest sources of a quote's sentences, only the earliest can contain them all. If it does, no message
    matches more and no later one matches as much. Only the remaining quotes need a candidate search.
    """
    originals = sentences.filter("level = 0").select(
        col("number").alias("parent"), "digest"
    )
    quote_window = Window.partitionBy(*_QUOTE_KEY)
    quoted = _with_latest_original(sentences, messages_per_period).withColumn(
        "total", F.sum("chars").over(quote_window)
    )
    quoted = quoted.filter(isnotnull("latest")).withColumns(
        {
            "known": F.sum("chars").over(quote_window),
            "parent": F.min("latest").over(quote_window),
        }
    )
    quoted = materialize(
        quoted.filter(col("known") / col("total") >= min_quoted_share), "quoted"
    )

    matches = (
        _count_matched_chars(quoted, originals, "parent")
        .filter("held = known")
        .select(*_QUOTE_KEY, "held", "parent")
    )
    matches = materialize(matches, "whole-quotes")
    unresolved = materialize(
        quoted.drop("parent").join(matches, _QUOTE_KEY, "left_anti"), "unsettled-quotes"
    )
    if not unresolved.isEmpty():
        matches = union_by_name(
            [
                matches,
                _find_parent_candidates(
                    unresolved, originals, messages_per_period, min_quoted_share
                ),
            ]
        )
    return matches.groupBy("number").agg(
        F.max(struct(-col("level"), "held", "parent")).parent.alias("parent")
    )


def _find_parent_candidates(
    quoted: DataFrame,
    originals: DataFrame,
    messages_per_period: int,
    min_quoted_share: float,
) -> DataFrame:
    """Return each quote's qualifying candidates, including the best, as ``parent`` and matched characters (``held``).

    Uses prefix filtering. Each sentence's latest source gives a lower bound on the best match. The most frequent
    sentences are skipped while their total length is below that bound, as the best match must also contain a rarer one.
    """
    latest_sources = quoted.select(
        *_QUOTE_KEY, col("latest").alias("parent")
    ).distinct()
    lower_bounds = (
        _count_matched_chars(
            latest_sources.join(quoted, _QUOTE_KEY), originals, "parent"
        )
        .groupBy(*_QUOTE_KEY)
        .agg(F.max("held").alias("least"))
    )
    message_groups, group_sentences = _group_by_content(
        lookup_join(
            originals, quoted.select("digest").distinct(), ["digest"], "left_semi"
        )
    )

    quoted_with_counts = lookup_join(
        quoted, group_sentences.groupBy("digest").count(), ["digest"]
    ).join(lower_bounds, _QUOTE_KEY)
    frequency_window = Window.partitionBy(*_QUOTE_KEY).orderBy(desc("count"), "digest")
    meets_threshold = (col("held") >= col("least")) & (
        col("held") / col("total") >= min_quoted_share
    )
    probe_sentences = quoted_with_counts.withColumn(
        "held", F.sum("chars").over(frequency_window)
    ).filter(meets_threshold)
    probe_sentences = materialize(
        probe_sentences.select(*_QUOTE_KEY, "least", "digest"), "telling-sentences"
    )
    candidates = lookup_join(probe_sentences, group_sentences, ["digest"]).filter(
        "first_said < number"
    )
    candidates = materialize(
        candidates.select(*_QUOTE_KEY, "least", "wording").distinct(), "candidates"
    )

    scored = _count_matched_chars(
        candidates.join(quoted, _QUOTE_KEY),
        group_sentences.drop("first_said"),
        "wording",
    ).filter(meets_threshold)
    quote_rows = scored.selectExpr(*_QUOTE_KEY, "wording AS digest", "held")
    source_rows = message_groups.selectExpr(
        "parent AS number", "0 AS level", "wording AS digest", "0L AS held"
    )
    matches = _with_latest_original(
        materialize(union_by_name([quote_rows, source_rows]), "scored-wordings"),
        messages_per_period,
    )
    return matches.select(*_QUOTE_KEY, "held", col("latest").alias("parent"))


def _group_by_content(originals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Group messages that have the same set of the given sentences, so that each group is scored only once.

    Returns the group key (``wording``) of each ``parent``, and each group's sentences (``digest``) with its
    earliest message (``first_said``).
    """
    message_groups = originals.groupBy("parent").agg(
        sort_array(collect_list("digest")).alias("digests")
    )
    message_groups = materialize(
        message_groups.withColumn("wording", xxhash64("digests")), "speakers"
    )
    distinct_groups = message_groups.groupBy("wording", "digests").agg(
        F.min("parent").alias("first_said")
    )
    group_sentences = distinct_groups.select(
        "wording", "first_said", explode("digests").alias("digest")
    )
    return message_groups.drop("digests"), materialize(group_sentences, "wordings")


def _count_matched_chars(
    quoted: DataFrame, originals: DataFrame, candidate_key: str
) -> DataFrame:
    """Sum the lengths of quoted sentences found in the candidate as ``held``, per quote and ``candidate_key``."""
    sentences = quoted.drop("latest")
    matched = lookup_join(sentences, originals, [candidate_key, "digest"], "left_semi")
    return matched.groupBy(*sentences.drop("digest", "chars").columns).agg(
        F.sum("chars").alias("held")
    )


def _with_latest_original(sentences: DataFrame, messages_per_period: int) -> DataFrame:
    """Return quoted rows with the ``latest`` earlier message that has the same ``digest`` at level zero, or null.

    Messages are bucketed into periods. The lookup checks the row's own period, then forward-fills from earlier ones.
    For n messages and periods of size sqrt(n), this bounds each window partition to about sqrt(n) rows.
    """
    source_number = when(col("level") == 0, col("number"))
    with_period = sentences.withColumn(
        "period", floor(col("number") / messages_per_period)
    )
    prior_periods_window = (
        Window.partitionBy("digest")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_period_sources = (
        with_period.groupBy("digest", "period")
        .agg(F.max(source_number).alias("last"))
        .select(
            "digest",
            "period",
            F.max("last").over(prior_periods_window).alias("carried"),
        )
        .dropna()
    )
    prior_messages_window = (
        Window.partitionBy("digest", "period")
        .orderBy("number")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_period.join(prior_period_sources, ["digest", "period"], "left")
        .withColumn(
            "latest",
            coalesce(F.max(source_number).over(prior_messages_window), "carried"),
        )
        .filter("level > 0")
        .drop("period", "carried")
    )


def _with_roots(links: DataFrame) -> DataFrame:
    """Add each ``number``'s ``root`` and ``depth`` by pointer jumping. Parents precede replies, so there are no cycles.

    While iterating, ``root`` is the ancestor ``depth`` steps up. Each pass doubles the jump distance and updates
    only the rows whose depth reached the previous distance.
    """
    depth = isnotnull("parent").cast("bigint")
    tree = materialize(
        links.withColumns({"root": coalesce("parent", "number"), "depth": depth}),
        "ancestors",
    )
    jump_distance = 1
    while not (active_rows := tree.filter(col("depth") == jump_distance)).isEmpty():
        ancestors = tree.select(
            col("number").alias("root"),
            col("root").alias("higher"),
            col("depth").alias("steps"),
        )
        updated_rows = lookup_join(active_rows, ancestors, ["root"]).selectExpr(
            "number", "parent", "higher AS root", "depth + steps AS depth"
        )
        tree = materialize(
            union_by_name([tree.filter(col("depth") < jump_distance), updated_rows]),
            "ancestors",
        )
        jump_distance *= 2
    return tree
