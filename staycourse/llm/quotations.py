"""Reconstruct conversation threads from quoted text, as found in email and forum archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycourse.functions.sql import to_columns, text
from staycourse.llm.corpus import deduplicate_by_id
from staycourse.operators.ranking import running_total, with_row_number
from staycourse.session import materialise

_QUOTE_PREFIX_PATTERN = text(r"^[ \t]*+>[ \t>]*+")
_ATTRIBUTION_PATTERN = text(
    r"\b(?:wrote|writes|schrieb|a écrit|escribió)\b[^:]{0,80}:\s*$"
)
# Matches the divider line and headers below which some email clients quote without `>` markers.
_DIVIDER_PATTERN = text(
    r"(?m)^--++ ?(?:Original Message|Ursprüngliche Nachricht|Message d'origine|Mensaje original)"
    r" ?--++[ \t]*+\r?\n(?:[\p{L}-]{1,20} ?:.*+\r?\n)*+"
)
_SENTENCE_END_PATTERN = text(r"[.!?。！？](?![a-z0-9])")
_IGNORED_CHARS_PATTERN = text(r"[^a-z\n\p{L}\p{M}\p{N}]+")
_WHITESPACE_PATTERN = text(r"(?U)\s+")
_TRIM_CHARS = text(" \t\r\n")
_WEIGHT_EXPR = "sum(length * 1000000L DIV writers) AS weight"
_LINK_COLUMNS = ("message.message_id", "original.message_id AS parent_id")


def link_conversations(messages: DataFrame, min_characters: int = 12) -> DataFrame:
    """Thread `messages` (`message_id`, `sent_at`, `role`, `text`) by matching their quoted text.

    Returns every message with `conversation_id` (the id of the root message), `turn` (0-based; a
    reply always comes after its parent), `parent_id`, `depth`, `role` and its `text` with quoted
    lines and attribution lines removed.

    A message with no matching quote starts a new conversation, as does one with null text, which
    becomes an empty string. Messages are ordered by `sent_at` (nulls first), then by id. Rows with
    a null id are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    deduplicated_df = deduplicate_by_id(
        messages.select("message_id", "sent_at", "role", "text"), "message_id"
    )
    parsed_df = parse_quote_levels(deduplicated_df)
    replies_df = _with_roots(
        find_parents(hash_passages(parsed_df, min_characters), min_characters)
    )
    threaded_df = deduplicated_df.join(replies_df, "message_id", "left").selectExpr(
        "coalesce(ancestor, message_id) AS conversation_id",
        *("message_id", "sent_at", "parent_id", "coalesce(depth, 0) AS depth"),
    )
    ordered_df = with_row_number(
        threaded_df, ["conversation_id"], ["sent_at", "message_id"], "turn"
    )
    unquoted_expr = r"array_join(filter(lines, line -> line.level = 0).content, '\n')"
    unquoted_df = parsed_df.selectExpr(
        "message_id", "role", f"btrim({unquoted_expr}, {_TRIM_CHARS}) AS text"
    )
    return ordered_df.join(unquoted_df, "message_id").selectExpr(
        "conversation_id",
        "turn - 1 AS turn",
        "message_id",
        "parent_id",
        "depth",
        "role",
        "text",
    )


def parse_quote_levels(messages: DataFrame) -> DataFrame:
    """Replace `text` with `lines`, each with its `content` and quote `level` (leading `>` count).

    An attribution line such as "Kim wrote:" is dropped if a more deeply quoted line follows, either
    directly or after one blank line. An unquoted "-----Original Message-----" divider is dropped
    along with its headers, and everything below it is nested one level deeper.
    """
    sections_expr = f"IF(contains(text, '--'), split(text, {_DIVIDER_PATTERN}), array(coalesce(text, '')))"
    prefix_expr = (
        f"IF(contains(line, '>'), regexp_extract(line, {_QUOTE_PREFIX_PATTERN}, 0), '')"
    )
    prefixed_lines_expr = (
        rf"transform(split(section, '\r?\n'), line -> array({prefix_expr}, line))"
    )
    section_lines_expr = f"""transform({prefixed_lines_expr}, pair -> named_struct(
        'level', dividers + length(pair[0]) - length(replace(pair[0], '>', '')),
        'content', substr(pair[1], length(pair[0]) + 1)))"""
    lines_expr = f"flatten(transform({sections_expr}, (section, dividers) -> {section_lines_expr}))"
    next_line_expr = "get(lines, i + IF(get(lines, i + 1) = struct(line.level, '' AS content), 2, 1))"
    is_attribution_expr = f"nvl({next_line_expr}.level, 0) > line.level AND line.content RLIKE {_ATTRIBUTION_PATTERN}"
    return messages.selectExpr("* EXCEPT (text)", f"{lines_expr} AS lines").withColumn(
        "lines", F.expr(f"filter(lines, (line, i) -> NOT ({is_attribution_expr}))")
    )


def hash_passages(parsed_df: DataFrame, min_characters: int) -> DataFrame:
    """Return the `hash` and `length` of each sentence and each whole block at one quote `level`.

    Case, punctuation and whitespace are ignored, so rewrapped and partial quotes still match.
    Sentences shorter than `min_characters` after normalisation are too common to identify a message
    and are skipped, but whole blocks are kept regardless of length. A block with no letters or
    digits is hashed on its punctuation and symbols.
    """
    block_start_expr = (
        r"IF(line.level <=> get(lines, i - 1).level, '', concat('\r', line.level, ':'))"
    )
    content_expr = (
        r"IF(trim(line.content) = '', '\n', replace(line.content, '\r', ' '))"
    )
    unwrapped_expr = f"array_join(transform(lines, (line, i) -> concat({block_start_expr}, {content_expr})), ' ')"
    body_expr = rf"regexp_replace(lower(substr(block, instr(block, ':') + 1)), {_SENTENCE_END_PATTERN}, '\n')"
    sentences_expr = rf"filter(split(body, '\n'), it -> length(it) >= {min_characters})"
    symbols_expr = f"regexp_replace(substr(block, instr(block, ':') + 1), {_WHITESPACE_PATTERN}, '')"
    passages_expr = rf"array_append({sentences_expr}, coalesce(nullif(replace(body, '\n', ''), ''), {symbols_expr}))"
    blocks_df = parsed_df.selectExpr(
        "struct(sent_at, message_id) AS message",
        rf"explode(split(substr({unwrapped_expr}, 2), '\r')) AS block",
    ).selectExpr(
        "message",
        "block",
        "int(substring_index(block, ':', 1)) AS level",
        f"regexp_replace({body_expr}, {_IGNORED_CHARS_PATTERN}, '') AS body",
    )
    return (
        blocks_df.selectExpr(
            "message", "level", f"explode(array_distinct({passages_expr})) AS passage"
        )
        .filter("passage <> ''")
        .selectExpr(
            "message", "level", "xxhash64(passage) AS hash", "length(passage) AS length"
        )
    )


def find_parents(passages_df: DataFrame, min_characters: int = 12) -> DataFrame:
    """Return the `parent_id` of each message that quotes an earlier one.

    A passage of at least `min_characters` that appears unquoted in exactly one message identifies
    that message. For shorter or repeated text, the source is the candidate whose own quotes match
    the most levels nested below that text. The parent is taken from the outermost quote level,
    unless none of its candidates match and a deeper level has a source. Replies to duplicates that
    no quote can distinguish are assigned to them in order.
    """
    passages_df = materialise(passages_df)
    levels_df = materialise(_summarise_quote_levels(passages_df, min_characters))
    unique_matches_df = levels_df.filter("sure IS NOT NULL").selectExpr(
        "message", "true AS fits", "sure.level", "sure.original"
    )
    is_ambiguous_expr = "it.original IS NOT NULL AND nvl(it.level < sure.level, true)"
    ambiguous_df = levels_df.selectExpr(
        "*", f"explode(filter(levels, it -> {is_ambiguous_expr}).level) AS level"
    )
    if ambiguous_df.isEmpty():
        return unique_matches_df.selectExpr(*_LINK_COLUMNS)
    quoted_df = materialise(passages_df.join(ambiguous_df, ["message", "level"]))
    unquoted_df = passages_df.filter("level = 0").join(
        quoted_df.select("hash").distinct(), "hash", "left_semi"
    )
    unquoted_df = materialise(
        _hash_with_context(unquoted_df.join(levels_df, "message")).select(
            "hash", "message"
        )
    )
    candidates_df = (
        _hash_with_context(quoted_df)
        .join(_get_first_occurrences(unquoted_df), "hash")
        .filter("original < message")
        .groupBy("message", "fits", "level", "agreement", "original")
        .agg(*to_columns(_WEIGHT_EXPR, "min(struct(writers, -length, hash)) AS rarest"))
        .unionByName(unique_matches_df, allowMissingColumns=True)
    )
    best_match_expr = (
        "max(struct(fits, -level, agreement, weight, original, rarest)) AS best"
    )
    best_matches_df = materialise(
        candidates_df.groupBy("message")
        .agg(F.expr(best_match_expr))
        .select("message", "best.*")
    )
    return _assign_replies_to_duplicates(best_matches_df, unquoted_df).selectExpr(
        *_LINK_COLUMNS
    )


def _get_first_occurrences(unquoted_df: DataFrame) -> DataFrame:
    """Aggregate to one row per `hash`, so that joins on very common hashes do not fan out."""
    aggregates = to_columns("min(message) AS original", "count(*) AS writers")
    return materialise(unquoted_df.groupBy("hash").agg(*aggregates))


def _summarise_quote_levels(passages_df: DataFrame, min_characters: int) -> DataFrame:
    """Return each message's quote `levels` and, as `sure`, the outermost with a unique source.

    Each level has `block`, the hash of its longest block, and `original`, the message in which most
    of its text first appeared. Passages are weighted by inverse frequency, and ties are broken by
    the latest message.
    """
    unquoted_df = passages_df.filter("level = 0")
    is_unique_expr = f"any(writers = 1 AND length >= {min_characters}) AS sure"
    candidates_df = (
        passages_df.filter("level > 0")
        .join(_get_first_occurrences(unquoted_df), "hash", "left")
        .withColumn("original", F.expr("IF(original < message, original, NULL)"))
        .unionByName(unquoted_df, allowMissingColumns=True)
        .groupBy("message", "level", "original")
        .agg(
            *to_columns(
                _WEIGHT_EXPR, is_unique_expr, "max(struct(length, hash)) AS longest"
            )
        )
    )
    best_match_expr = "max(struct(sure, weight, original)) FILTER (WHERE original IS NOT NULL) AS best"
    levels_expr = "sort_array(collect_list(struct(level, block, best.original, best.sure))) AS levels"
    return (
        candidates_df.repartition("message")
        .groupBy("message", "level")
        .agg(*to_columns(best_match_expr, "max(longest).hash AS block"))
        .groupBy("message")
        .agg(F.expr(levels_expr))
        .selectExpr("*", "get(filter(levels, it -> it.sure), 0) AS sure")
    )


def _hash_with_context(passages_df: DataFrame) -> DataFrame:
    """Hash each passage with zero, one or more nested levels as context, at increasing `agreement`.

    A level is represented by its source message, if known, so trimmed quotes still match. The last
    context is the exact text of all levels. A whole block also gets a separate hash, so a message
    containing only that text is preferred over one that contains more.
    """
    source_expr = "IF(it.original IS NULL, it.block, xxhash64(it.original))"
    nested_expr = f"transform(slice(levels, 2, size(levels)), it -> struct(it.level - level, {source_expr}))"
    prefix_hashes_expr = (
        "transform(sequence(0, size(nested)), n -> xxhash64(slice(nested, 1, n)))"
    )
    exact_hash_expr = (
        "xxhash64(transform(levels, it -> struct(it.level - level, it.block)))"
    )
    return (
        passages_df.withColumn(
            "levels", F.expr("filter(levels, it -> it.level >= level)")
        )
        .selectExpr("*", f"{nested_expr} AS nested")
        .selectExpr(
            "*",
            "explode(array_distinct(array(false, hash = levels[0].block))) AS whole",
        )
        .selectExpr("*", "size(nested) = 0 AS innermost")
        .selectExpr(
            "*",
            f"posexplode(array_append({prefix_hashes_expr}, {exact_hash_expr})) AS (agreement, context)",
        )
        .selectExpr(
            *(
                "message",
                "level",
                "length",
                "agreement",
                "innermost OR agreement > 0 AS fits",
            ),
            "xxhash64(hash, whole, context) AS hash",
        )
    )


def _assign_replies_to_duplicates(
    matches_df: DataFrame, unquoted_df: DataFrame
) -> DataFrame:
    """Set the n-th reply's `original` to the n-th duplicate, or the latest one sent by then.

    The true parent cannot be determined, but pairing in order keeps repeated conversations separate.
    """
    is_tied_expr = "fits AND nvl(rarest.writers, 1) > 1"
    resolved_df = matches_df.filter(f"NOT ({is_tied_expr})").select(
        "message", "original"
    )
    replies_df = matches_df.filter(is_tied_expr).selectExpr(
        "rarest.hash", "message", "0 AS is_copy"
    )
    if replies_df.isEmpty():
        return resolved_df
    duplicates_df = unquoted_df.join(
        replies_df.select("hash").distinct(), "hash", "left_semi"
    ).distinct()
    combined_df = materialise(
        replies_df.unionByName(duplicates_df.selectExpr("*", "1 AS is_copy"))
    )
    order_by = ["message", "is_copy"]
    counts_df = materialise(
        running_total(combined_df, ["hash"], order_by, "is_copy", "copies")
    )
    counts_df = materialise(
        running_total(counts_df, ["hash"], order_by, "1 - is_copy", "replies")
    )
    numbered_duplicates_df = counts_df.filter("is_copy = 1").selectExpr(
        "hash", "copies AS n", "message AS original"
    )
    numbered_replies_df = counts_df.filter("is_copy = 0").selectExpr(
        "hash", "least(copies, replies) AS n", "message"
    )
    return resolved_df.unionByName(
        numbered_replies_df.join(numbered_duplicates_df, ["hash", "n"]).select(
            "message", "original"
        )
    )


def _with_roots(parents_df: DataFrame) -> DataFrame:
    """Add each reply's root `ancestor` and `depth` using pointer jumping (path doubling)."""
    initial_paths_df = parents_df.selectExpr(
        "*", "parent_id AS ancestor", "1 AS depth", "false AS done"
    )
    paths_df = materialise(initial_paths_df)
    while not (pending_df := paths_df.filter("NOT done")).isEmpty():
        ancestors_df = paths_df.selectExpr(
            "message_id AS ancestor", "struct(ancestor, depth, done) AS up"
        )
        extended_df = pending_df.join(ancestors_df, "ancestor", "left").selectExpr(
            "message_id",
            "parent_id",
            "coalesce(up.ancestor, ancestor) AS ancestor",
            "depth + coalesce(up.depth, 0) AS depth",
            "coalesce(up.done, true) AS done",
        )
        paths_df = materialise(
            paths_df.filter("done").unionByName(extended_df).hint("rebalance")
        )
    return paths_df.drop("done")
