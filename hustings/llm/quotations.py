"""Turning threads full of quoted mail into plain chats, in which each reply follows the message that it quotes.

Lines that start with ``>`` are quotations, and more marks mean a quotation within a quotation. Neighbouring lines of
one level form a passage. Passages and their lines are normalised and hashed, and the quoted ones are joined to the
message that first said them. Only hashes are shuffled for this, and only built-in functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    lpad,
    min_by,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
    when,
    xxhash64,
    zip_with,
)

from hustings.llm.columns import let, text_or_empty
from hustings.llm.threads import reply_order
from hustings.operators.joins import salted_join
from hustings.operators.ordered import OrderedGroups
from hustings.sources.scratch import materialize

_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
# A line such as "On Monday, Ann wrote:" that introduces the quotation below it.
_ATTRIBUTION_PATTERN = r"(?md)^.*+(?<=\b(wrote|writes): ?)\n(?=\s*>)"
_SLOT_KEYS = ["thread", "slot"]
_MESSAGE_KEYS = ["thread", "message"]


def link_quotations(messages: DataFrame) -> DataFrame:
    """Every message without its quotations, and its place in the conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``, and ignores other columns. Returns those four, and

    - ``quotes``: the ``level`` and ``turn`` of each earlier message of the conversation that it quotes, with the
      number of ``characters`` matched; outermost level first, then the most characters, then the latest turn;
    - ``reply_to``: the turn of the first of these, or else null, and the message then answers the one before it;
    - ``position`` from 0 and ``depth`` in the tree of replies, read depth first.

    Matching ignores case, spacing and the wrapping of a passage. A quotation of something unknown is removed without a
    link. Null text is empty, a long one is read whole, and a message that only quotes stays with an empty text. Null
    ``conv_id`` is a conversation of its own, null turns come first, and a null role stays null. Repeated rows count
    once, and different messages with one turn are put in an order fixed by their content. No rows give no rows.
    """
    parsed = materialize(_parse_messages(messages))
    slots = materialize(parsed.select(_SLOT_KEYS).distinct())
    numbers = materialize(
        OrderedGroups(slots, ["thread"], "slot").count_before("message").rows()
    )
    prints = parsed.join(numbers, _SLOT_KEYS).select(
        *_MESSAGE_KEYS, "turn", inline("prints")
    )
    quotes = _find_quoted_messages(
        prints, sample_from=parsed.select("thread", inline("prints"))
    )
    first = col("quotes")[0]
    parent = coalesce(first["original"], when(col("message") > 0, col("message") - 1))
    replies = materialize(
        numbers.join(quotes, _MESSAGE_KEYS, "left").withColumn("parent", parent)
    )
    placed = replies.join(reply_order(replies), _MESSAGE_KEYS)
    listed = transform("quotes", lambda quote: quote.dropFields("order", "original"))
    return (
        parsed.dropDuplicates(_SLOT_KEYS)
        .join(placed, _SLOT_KEYS)
        .withColumns({"reply_to": first["turn"], "quotes": coalesce(listed, array())})
        .select(
            "conv_id", "turn", "role", "text", "quotes", "reply_to", "position", "depth"
        )
    )


def format_chats(linked: DataFrame, messages_per_part: int = 256) -> DataFrame:
    """The result of ``link_quotations`` as training chats, each message as ``<|role|>``, a new line and its text.

    Returns ``conv_id``, ``part``, ``n_messages``, ``n_linked``, the ``turns`` in reply order, and the ``chat``. A long
    conversation goes on in further parts, so that no row grows without bound. A null role is written as ``unknown``.
    """
    part = call_function("div", col("position"), lit(messages_per_part)).alias("part")
    shown = concat(
        lit("<|"), coalesce("role", lit("unknown")), lit("|>\n"), "text"
    ).alias("shown")
    parts = linked.groupBy("conv_id", part).agg(
        count("*").alias("n_messages"),
        count_if(size("quotes") > 0).alias("n_linked"),
        sort_array(collect_list(struct("position", "turn", shown))).alias("messages"),
    )
    rendered = {
        "turns": col("messages.turn"),
        "chat": array_join("messages.shown", "\n"),
    }
    return parts.withColumns(rendered).drop("messages")


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Each message's own ``text`` and its ``prints``, a filled ``thread``, and a ``slot`` that sorts as turns do."""
    turn = col("turn").cast("long")
    sortable_turn = coalesce(
        lpad(F.hex(turn.bitwiseXOR(-(1 << 63))), 16, "0"), lit("-")
    )
    lines = transform(
        F.split(
            regexp_replace(
                replace(text_or_empty(), lit("\r\n"), lit("\n")),
                _ATTRIBUTION_PATTERN,
                "",
            ),
            "\n",
        ),
        lambda line: struct(
            length(
                translate(regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), " \t", "")
            ).alias("level"),
            regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body"),
        ),
    )
    split = messages.select(
        "conv_id",
        "turn",
        "role",
        coalesce(concat(lit("="), col("conv_id").cast("string")), lit("")).alias(
            "thread"
        ),
        concat(
            sortable_turn, F.hex(xxhash64(isnull("role"), "role", text_or_empty()))
        ).alias("slot"),
        lines.alias("lines"),
    )
    own = array_join(F.filter("lines", lambda line: line["level"] == 0)["body"], "\n")
    return split.withColumns(
        {"text": btrim(own, lit("\n")), "prints": _fingerprint_lines(col("lines"))}
    ).drop("lines")


def _fingerprint_lines(lines: Column) -> Column:
    """The ``level``, hash and length of every line, and of every paragraph or passage that has several lines."""

    def normalised(line: Column) -> Column:
        return line.withField(
            "body", trim(regexp_replace(lower(line["body"]), r"\s{2,}|[^\S ]", " "))
        )

    def print_of(level: Column, body: Column, is_line: bool) -> Column:
        digest = xxhash64(body).alias("digest")
        characters = length(body).alias("characters")
        return struct(
            level.alias("level"), digest, characters, lit(is_line).alias("is_line")
        )

    def stretches(clean: Column, blank_lines_cut: bool) -> Column:
        def is_cut(at: Column) -> Column:
            before = get(clean, at - 1)
            line = get(clean, at)
            cut = ~before["level"].eqNullSafe(line["level"])
            return cut | (before["body"] == "") if blank_lines_cut else cut

        def joined(start: Column, end: Column) -> Column:
            bodies = array_remove(F.slice(clean, start + 1, end - start)["body"], "")
            return when(
                end - start > 1,
                print_of(clean[start]["level"], array_join(bodies, " "), False),
            )

        cuts = F.filter(sequence(lit(0), size(clean)), is_cut)
        return let(cuts, lambda at: zip_with(at, F.slice(at, 2, size(at)), joined))

    def all_prints(clean: Column) -> Column:
        single = transform(
            clean, lambda line: print_of(line["level"], line["body"], True)
        )
        prints = concat(single, stretches(clean, True), stretches(clean, False))
        return F.filter(prints, lambda entry: entry["characters"] > 0)

    return let(transform(lines, normalised), all_prints)


def _find_quoted_messages(prints: DataFrame, sample_from: DataFrame) -> DataFrame:
    """The sorted ``quotes`` of each message that has any. A digest has one original, so the join adds no rows."""
    said = prints.filter(col("level") == 0).groupBy("thread", "digest")
    originals = said.agg(
        F.min("message").alias("original"), min_by("turn", "message").alias("turn")
    )
    quoted = prints.filter(col("level") > 0).drop("turn")
    matches = salted_join(
        quoted,
        originals,
        ["thread", "digest"],
        spread_by="message",
        sample_from=sample_from,
    )
    matches = (
        matches.filter(col("original") < col("message"))
        .repartition(*_MESSAGE_KEYS)
        .distinct()
    )
    by_lines, by_passages = (
        F.sum(when(col("is_line") == flag, col("characters"))) for flag in (True, False)
    )
    characters = greatest(by_lines, by_passages).alias("characters")
    links = matches.groupBy(*_MESSAGE_KEYS, "level", "original", "turn").agg(characters)
    order = struct("level", -col("characters"), -col("original")).alias("order")
    quote = struct(order, "original", "level", "turn", "characters")
    return links.groupBy(*_MESSAGE_KEYS).agg(
        sort_array(collect_list(quote)).alias("quotes")
    )
