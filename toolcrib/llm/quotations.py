"""Reconstruct conversations from threads with quoted replies, such as mailing lists and forums.

Quoted passages are matched by hash to the message they first appeared in, which identifies each message's parent.
The quotes are then removed, and every reply is ordered after its parent. Linking shuffles only hashes. Each text is
shuffled once for ordering, and once more if the positions table for long conversations is too large to broadcast.
Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from toolcrib.errors import InvalidOptionError
from toolcrib.functions.binding import let
from toolcrib.llm.corpus import deduplicate_by_key, save
from toolcrib.llm.reply_order import compute_reply_positions
from toolcrib.operators.joins import skew_join
from toolcrib.operators.ranking import first_row_per_group

QUOTE_PREFIX_PATTERN = r"^[ \t]*>[> \t]*"
# A line such as "On Monday, Kim wrote:" directly before a deeper quote belongs to that quote.
ATTRIBUTION_PATTERN = r"(?iu)\b(wrote|writes|schrieb|a écrit|escribió)\b.{0,80}:\s*$"

# Shorter passages that occur in several messages, such as "Thanks", are weak evidence of which one is quoted.
MIN_DISTINCTIVE_CHARS = 8
TURNS_PER_PART = 512
CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"
UNKNOWN_ROLE = "unknown"

_MESSAGE_KEYS = ["conv_id", "turn"]


def _parse_lines(text: Column) -> Column:
    """Parse each line into its quote ``level`` and the ``body`` after the quote prefix, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, QUOTE_PREFIX_PATTERN, "").alias("body"),
        )

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_level = F.coalesce(F.get(lines, index + 1)["level"], F.lit(0))
            return (next_level > line["level"]) & line["body"].rlike(
                ATTRIBUTION_PATTERN
            )

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    return let(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)


def strip_quotes(text: Column) -> Column:
    """Remove quoted lines, their attributions and the resulting extra blank lines from a text."""
    unquoted_lines = F.filter(_parse_lines(text), lambda line: line["level"] == 0)[
        "body"
    ]
    return F.btrim(
        F.regexp_replace(F.array_join(unquoted_lines, "\n"), r"\n{3,}", "\n\n"),
        F.lit("\n"),
    )


def _group_paragraphs(lines: Column) -> Column:
    """Concatenate each run of two or more non-blank lines at the same quote level into one ``body``."""

    def is_continuation(index: Column) -> Column:
        previous = F.get(lines, index - 1)
        line = F.get(lines, index)
        both_non_blank = (F.trim(previous["body"]) != "") & (F.trim(line["body"]) != "")
        return F.coalesce(
            both_non_blank & (previous["level"] == line["level"]), F.lit(False)
        )

    def merge_lines(start: Column, end: Column) -> Column:
        body = F.array_join(F.slice(lines, start + 1, end - start)["body"], " ")
        return F.when(
            end - start > 1,
            F.struct(F.get(lines, start)["level"].alias("level"), body.alias("body")),
        )

    breaks = F.filter(
        F.sequence(F.lit(0), F.size(lines)), lambda index: ~is_continuation(index)
    )
    return F.array_compact(
        let(
            breaks,
            lambda bounds: F.zip_with(
                bounds, F.slice(bounds, 2, F.size(bounds)), merge_lines
            ),
        )
    )


def _extract_passages(messages: DataFrame) -> DataFrame:
    """Return the ``level``, ``digest`` and length of every non-blank line and paragraph.

    Case and whitespace are normalized first, so rewrapped quotes still match.
    """
    passages = let(
        _parse_lines(F.col("text")),
        lambda lines: F.concat(lines, _group_paragraphs(lines)),
    )
    normalized_body = F.lower(F.trim(F.regexp_replace("body", r"[\s\p{Z}]+", " ")))
    normalized = messages.select(*_MESSAGE_KEYS, F.inline(passages)).withColumn(
        "wording", normalized_body
    )
    return normalized.filter(F.col("wording") != "").select(
        *_MESSAGE_KEYS,
        "level",
        F.xxhash64("wording").alias("digest"),
        F.length("wording").alias("chars"),
    )


def infer_reply_links(messages: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turn`` and ``reply_to`` for each message that quotes an earlier one in its conversation.

    A passage is attributed to the first message that contains it unquoted. The parent is the message quoted at the
    shallowest level, with ties broken by the most quoted characters and then the latest turn. A passage of any length
    can create a link, but within a level, short passages shared by several messages count only as a tiebreaker.
    """
    unquoted = _extract_passages(messages).filter("level = 0")
    originals = unquoted.groupBy("conv_id", "digest").agg(
        F.min("turn").alias("reply_to"),
        (F.min("turn") < F.max("turn")).alias("is_shared"),
    )
    quoted = _extract_passages(messages.filter(F.col("text").contains(">"))).filter(
        "level > 0"
    )
    matched_quotes = skew_join(quoted, originals, ["conv_id", "digest"]).filter(
        "reply_to < turn"
    )
    candidates = matched_quotes.groupBy(*_MESSAGE_KEYS, "reply_to", "level").agg(
        F.expr(
            f"sum(IF(is_shared AND chars < {MIN_DISTINCTIVE_CHARS}, 0, chars)) AS distinctive"
        ),
        F.sum("chars").alias("chars"),
    )
    order_by = ["level", F.desc("distinctive"), F.desc("chars"), F.desc("reply_to")]
    return first_row_per_group(candidates, _MESSAGE_KEYS, order_by).select(
        *_MESSAGE_KEYS, "reply_to"
    )


def _sort_in_reply_order(messages: Column) -> Column:
    """Reorder all messages of a conversation depth first. The input must be sorted by turn.

    Each message is inserted after its parent's current subtree, which is the run of deeper messages that follows
    the parent.
    """

    def insert_message(ordered: Column, message: Column) -> Column:
        turns = ordered["message"]["turn"]
        parent_position = F.array_position(
            turns, F.coalesce(message["reply_to"], F.array_max(turns))
        )

        def insert_after_subtree(position: Column) -> Column:
            depth = F.coalesce(F.get(ordered, position - 1)["depth"], F.lit(0)) + 1
            ends_subtree = F.transform(
                ordered,
                lambda other, index: (index >= position) & (other["depth"] < depth),
            )
            insert_position = F.array_position(
                F.array_append(ends_subtree, True), True
            ).cast("int")
            return F.array_insert(
                ordered,
                insert_position,
                F.struct(depth.alias("depth"), message.alias("message")),
            )

        return let(
            F.coalesce(parent_position, F.lit(0)).cast("int"), insert_after_subtree
        )

    entry_schema = "struct<depth: int, message: struct<turn: bigint, reply_to: bigint, role: string, text: string>>"
    return F.aggregate(
        messages, F.array().cast(f"array<{entry_schema}>"), insert_message
    )["message"]


def _build_thread_entries(messages: DataFrame, part_turns: int) -> DataFrame:
    """Return one row for each message's content (``said``) and one for its reply ``link``, if any.

    Both have the message's ``position`` in reply order if its conversation spans several parts. Other conversations
    are later aggregated into a single row and ordered there.
    """
    keys = messages.select(_MESSAGE_KEYS)
    links = infer_reply_links(messages)
    positions = None
    long_convs = (
        keys.groupBy("conv_id")
        .count()
        .filter(F.col("count") > part_turns)
        .drop("count")
    )
    if not long_convs.isEmpty():
        links = save(links, "reply-links")
        positions = compute_reply_positions(
            skew_join(keys, long_convs, "conv_id", "semi").join(
                links, _MESSAGE_KEYS, "left"
            )
        )
    content_rows = messages.select(
        *_MESSAGE_KEYS,
        F.struct("turn", "role", strip_quotes(F.col("text")).alias("text")).alias(
            "said"
        ),
    )
    link_rows = links.select(*_MESSAGE_KEYS, F.struct("turn", "reply_to").alias("link"))
    entries = content_rows.unionByName(link_rows, allowMissingColumns=True)
    if positions is None:
        return entries.withColumn("position", F.lit(None).cast("bigint"))
    return entries.join(positions, _MESSAGE_KEYS, "left")


def thread_messages(
    messages: DataFrame, part_turns: int = TURNS_PER_PART, template: str = CHAT_TEMPLATE
) -> DataFrame:
    """Build conversations in reply order, without quotes, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part``, the ``messages`` (``turn``, ``reply_to``, ``role``, ``text``) and the ``text``
    rendered from their roles and texts with ``template``. Replies follow their parent depth first, with siblings in
    turn order. A message that quotes no known message has a null ``reply_to`` and follows the previous turn.

    To bound row size, each conversation is split into parts of ``part_turns`` messages after ordering. Parts are
    numbered from 0, and concatenating them gives the whole conversation in reply order.

    Null text is treated as empty and a null role as ``UNKNOWN_ROLE``. A message with no unquoted text stays in
    ``messages`` but is not rendered. Rows with a null ``conv_id`` or ``turn`` are dropped, duplicates on that key keep
    the maximum text, and other columns are ignored. Empty input produces empty output.
    """
    if part_turns < 1:
        raise InvalidOptionError("a part must hold at least one turn")
    normalized = messages.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        f"coalesce(role, '{UNKNOWN_ROLE}') AS role",
        "coalesce(text, '') AS text",
    )
    content = F.when(
        F.col("said").isNotNull(),
        F.struct("position", "said.turn", "said.role", "said.text"),
    )
    parts = (
        _build_thread_entries(
            deduplicate_by_key(normalized, *_MESSAGE_KEYS), part_turns
        )
        .groupBy(
            "conv_id",
            F.floor(F.coalesce("position", F.lit(0)) / part_turns).alias("part"),
        )
        .agg(
            F.sort_array(F.collect_list(content)).alias("said"),
            F.expr("map_from_entries(collect_list(link)) links"),
        )
    )

    def add_reply_to(message: Column, parents: Column) -> Column:
        turn, role, text = (
            message[name].alias(name) for name in ("turn", "role", "text")
        )
        return F.struct(
            turn,
            F.try_element_at(parents, message["turn"]).alias("reply_to"),
            role,
            text,
        )

    def render_message(message: Column) -> Column:
        return F.when(
            message["text"] != "",
            F.format_string(template, message["role"], message["text"]),
        )

    linked = let(
        F.col("links"),
        lambda parents: F.transform(
            "said", lambda message: add_reply_to(message, parents)
        ),
    )
    sorted_messages = F.when(
        F.col("said")[0]["position"].isNull(), _sort_in_reply_order(linked)
    ).otherwise(linked)
    ordered_parts = parts.select("conv_id", "part", sorted_messages.alias("messages"))
    return ordered_parts.withColumn(
        "text", F.array_join(F.transform("messages", render_message), "")
    )
