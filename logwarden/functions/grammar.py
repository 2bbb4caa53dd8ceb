"""Column expressions that turn one access log line into typed request fields.

The grammar is searched anywhere in a line and the leftmost match wins:

    ip  " "  any text  " "  "[" timestamp "]"  " "  '"' method path protocol '"'  " " status " " size

``ip`` is four runs of ASCII digits joined by dots (ranges are not checked), the
free text between ip and timestamp is as long as possible (so when two requests
are glued on one line the last one wins), the request is three tokens separated
by whitespace, ``status`` is a digit run and ``size`` a digit run or ``-``.
Anything after the size is ignored. Common and Combined Log Format both match;
IPv6 clients, host names and malformed requests do not.

Character classes are spelled out as ASCII so every engine reads them alike.

All expressions are built-in Spark functions, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace and its complement, as used between and inside request tokens.
_WS = r"[ \t\n\x0B\f\r]"
_NON_WS = r"[^ \t\n\x0B\f\r]"

# The end of the grammar, searched from the end of the line: what stands before it,
# timestamp text, method, path, protocol, status text, size text. A line without such
# an end matches the second alternative, with all groups empty.
_LINE_END = (
    r"(?s)\A(?:(.*) \[([^\]]++)\] "
    rf'"({_NON_WS}+){_WS}+({_NON_WS}+){_WS}+({_NON_WS}+)" '
    r"([0-9]+) ([0-9]+|-).*|.*)\z"
)
# The fields found so far, then the leftmost ip in the text before them. An ip may start
# only where its first run of digits does, so long digit runs are read once.
_CLIENT = (
    r"(?s)\A(?:((?:[^\n]*+\n){5}[^\]]*+)\].*?(?<![0-9])([0-9]++\.[0-9]++\.[0-9]++\.[0-9]++) .*|.*)\z"
)

FIELD_NAMES = (
    "ip",
    "timestamp_text",
    "method",
    "path",
    "protocol",
    "status_text",
    "size_text",
)

# Shape a timestamp text must have before it is handed to the date parser:
# day of one or two digits / three-letter month / four-digit year : HH:mm:ss,
# one space, then an offset of +HHMM, -HHMM, +HH:MM or -HH:MM.
TIMESTAMP_SHAPE = (
    r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{2}:?[0-9]{2}$"
)
TIMESTAMP_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"
TIMESTAMP_FORMAT_COLON_OFFSET = "d/MMM/yyyy:HH:mm:ss XXX"

# A line is rewritten into its fields joined by newlines. The timestamp goes last
# because it is the only field that may itself hold a newline; a split limited to seven
# parts then leaves it whole. It never holds a closing bracket, which therefore parts it
# from the text before it until the client is found.
_SEPARATOR = "\n"


def rewrite_line(raw: Column) -> Column:
    """Rewrite a whole line into its captured fields joined by newlines.

    These two steps are the only regex evaluations of the grammar; each reads a line in
    time that does not explode with its length, whatever a client wrote into it. A line
    that does not match becomes a lone newline. Bytes that are not valid UTF-8 count as
    replacement characters. Use :func:`fields_from_rewrite` on the result in a later
    projection, so the optimizer does not copy the regex into every field.
    """
    ended = F.regexp_replace(F.make_valid_utf8(raw), _LINE_END, "$3\n$4\n$5\n$6\n$7\n$2]$1")
    return F.regexp_replace(ended, _CLIENT, "$2\n$1")


def fields_from_rewrite(rewritten: Column) -> list[Column]:
    """The seven grammar fields, in ``FIELD_NAMES`` order, from a rewritten line.

    Every field is null when the grammar did not match; when it matched none is
    null or empty. Nothing is trimmed, decoded or case-folded.
    """
    parts = F.when(~rewritten.startswith(_SEPARATOR), F.split(rewritten, _SEPARATOR, 7))
    order = [0, 6, 1, 2, 3, 4, 5]  # positions of the FIELD_NAMES in the rewrite
    return [parts.getItem(i).alias(name) for name, i in zip(FIELD_NAMES, order)]


def parse_log_timestamp(text: Column) -> Column:
    """Parse a log timestamp such as ``10/Mar/2024:12:00:00 +0100`` to a UTC instant.

    Month names are matched in any case. Impossible dates, second 60, a missing
    or malformed offset and any trailing text give null.
    """
    well_formed = text.rlike(TIMESTAMP_SHAPE)
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)),
        F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT_COLON_OFFSET)),
    )
    return F.when(well_formed, parsed)


def cast_status(text: Column) -> Column:
    """HTTP status as an integer, with no range check; null when it overflows INT."""
    return text.try_cast("int")


def normalize_size(text: Column) -> Column:
    """Response size in bytes: ``-`` is 0, otherwise the digits as a BIGINT (null on overflow)."""
    return F.when(text == "-", F.lit(0).cast("bigint")).otherwise(text.try_cast("bigint"))


def typed_request_columns() -> list[Column]:
    """Typed request columns over a frame holding the seven ``FIELD_NAMES`` texts."""
    return [
        F.col("ip"),
        parse_log_timestamp(F.col("timestamp_text")).alias("timestamp"),
        F.col("method"),
        F.col("path"),
        F.col("protocol"),
        cast_status(F.col("status_text")).alias("status"),
        normalize_size(F.col("size_text")).alias("size"),
    ]
