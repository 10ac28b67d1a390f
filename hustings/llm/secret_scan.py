"""Detect credentials in text using known regex patterns and sliding-window entropy.

A candidate is a run of characters from one class, such as hexadecimal digits. A window slides over it, updating only
the counts of the incoming and outgoing characters at each step. The whole candidate is reported if any window reaches
the entropy threshold of its class, unless it matches the allow-list. The scan is a single projection of built-in
functions and needs no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from hustings.llm.columns import select_id_and_text, let, prefix_sums

# Entropy terms are fixed-point multiples of this fraction of a bit, so rounding error does not accumulate.
_ENTROPY_RESOLUTION = 2.0**-30


@dataclass(frozen=True)
class Pattern:
    """A known secret format. The full match is reported if its ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet used in keys, with the entropy threshold (bits per character) for flagging a ``window``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=24, min_bits=3.0),
    CharacterClass(
        "entropy_base36",
        string.ascii_uppercase + string.digits,
        window=20,
        min_bits=3.7,
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.1,
    ),
)
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(1|256|384|512)-",  # published checksums
    r"^[0-9]+$",  # plain numbers
    r"^[A-Z]?[a-z/_-]+$|^[A-Z_-]+$",  # words, paths and constant names
    r"(?i)example|placeholder|abcdefghij|0123456789",  # sample values and alphabets
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[Pattern] = PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, a list of ``start``, ``end``, ``kind`` and peak entropy in ``bits``.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start, then by kind in the
    order given; spans of different kinds may overlap. The allow-list suppresses entropy findings, not pattern matches.
    Null or empty text has no spans, and long texts are not truncated. Rows are scanned independently, so null ids
    and duplicate rows pass through. Other columns are ignored, and an empty input returns no rows.
    """
    text = col("text")
    findings = [
        _pattern_spans(text, pattern, rank) for rank, pattern in enumerate(patterns)
    ]
    findings += [
        _entropy_spans(text, char_class, allow_list, rank)
        for rank, char_class in enumerate(char_classes, len(patterns))
    ]
    spans = transform(
        sort_array(concat(*findings)), lambda span: span.dropFields("rank")
    )
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def peak_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum windowed Shannon entropy, in bits per character, of a candidate at least one window long.

    A window's entropy is ``log2(w) - sum(c * log2(c)) / w`` over its counts ``c``, so only that sum needs updating.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(max(count, 1)) / _ENTROPY_RESOLUTION)
        for count in range(width + 1)
    ]
    term_deltas = array(
        *(
            lit(term - prev_term).cast("long")
            for prev_term, term in zip([0, *terms], terms)
        )
    )
    chars = regexp_extract_all(candidate, lit("."), 0)

    def compute_max_entropy(symbols: Column) -> Column:
        def advance_window(state: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = coalesce(get(symbols, index - width), lit(-1))
            counts = state["counts"]
            incoming_count = counts[incoming] + (incoming != outgoing).cast("int")
            total = (
                state["total"]
                - term_deltas[zeroifnull(get(counts, outgoing))]
                + term_deltas[incoming_count]
            )
            updated_counts = transform(
                counts,
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            return _window_state(
                updated_counts,
                total,
                when(index >= width - 1, least(state["lowest"], total)),
            )

        initial_state = _window_state(
            array_repeat(lit(0), len(char_class.alphabet)), lit(0), lit(None)
        )
        min_total = aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["lowest"]
        return F.round(math.log2(width) - min_total * (_ENTROPY_RESOLUTION / width), 6)

    return let(
        transform(chars, lambda char: position(char, lit(char_class.alphabet)) - 1),
        compute_max_entropy,
    )


def _window_state(counts: Column, total: Column, min_total: Column) -> Column:
    return struct(
        counts.alias("counts"),
        total.cast("long").alias("total"),
        min_total.cast("long").alias("lowest"),
    )


def _pattern_spans(text: Column, pattern: Pattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], pattern.regex, pattern.group))
            >= pattern.min_length
        )

    matches = F.filter(_find_matches(text, pattern.regex), meets_min_length)
    return transform(
        matches,
        lambda match: _span(match, rank, pattern.kind, lit(None).cast("double")),
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        allow_regex = "|".join(f"(?:{regex})" for regex in allow_list)
        candidates = F.filter(
            candidates, lambda match: ~match["value"].rlike(allow_regex)
        )
    spans = transform(
        candidates,
        lambda match: _span(
            match, rank, char_class.kind, peak_entropy(match["value"], char_class)
        ),
    )
    return F.filter(spans, lambda span: span["bits"] >= char_class.min_bits)


def _find_matches(text: Column, regex: str) -> Column:
    """Return the ``value`` and ``end`` of each leftmost match. End offsets are prefix sums of gap and match lengths."""

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), add_end_offsets)


def _span(match: Column, rank: int, kind: str, bits: Column) -> Column:
    return struct(
        (match["end"] - length(match["value"])).alias("start"),
        lit(rank).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        bits.alias("bits"),
    )
