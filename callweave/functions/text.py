"""Text column expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of ASCII digits.
DIGIT_RUN = "[0-9]+"
# Characters at or below U+0020, which Java's String.trim removes.
CONTROL_OR_SPACE = "\\x00-\\x20"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digit_runs(c: Column | str) -> Column:
    """All maximal runs of ASCII digits, in order; empty for NULL text.

    Group 0 is passed explicitly: ``regexp_extract_all`` defaults to group 1.
    """
    return F.coalesce(F.regexp_extract_all(_col(c), F.lit(DIGIT_RUN), F.lit(0)),
                      F.array().cast("array<string>"))


def last_element(arr: Column) -> Column:
    """The last element of an array, NULL when it is empty."""
    return F.try_element_at(arr, F.lit(-1))


def nth_element(arr: Column, n: int) -> Column:
    """The n-th (1-based) element, NULL when the array is shorter."""
    return F.try_element_at(arr, F.lit(n))


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters at or below U+0020."""
    return F.regexp_replace(_col(c), f"^[{CONTROL_OR_SPACE}]+|[{CONTROL_OR_SPACE}]+\\z", "")


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, malformed sequences becoming U+FFFD.

    ``decode`` raises on malformed input since Spark 4, so the bytes are
    reinterpreted as a string and repaired instead.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8."""
    return F.is_valid_utf8(_col(c).cast("string"))


def split_lines(content: Column | str) -> Column:
    """File content split on ``\\n`` without the empty piece after a final newline.

    Empty or NULL content gives an empty array, so an empty file yields no lines.
    """
    content = _col(content)
    return F.when(content.isNull() | (content == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(F.regexp_replace(content, "\n\\z", ""), "\n", -1))


#: Only what RFC 8259 allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(c: Column | str) -> Column:
    """Whether a text is exactly one JSON value; false for NULL and empty text.

    Names may repeat inside an object. The parser stops after the first value. Only
    a text that is one value stays readable both as the one element of an array and
    as the one member of an object.
    """
    as_element = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<string>", STRICT_JSON)
    as_member = F.from_json(F.concat(F.lit('{"v":'), _col(c), F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce((F.size(as_element) == 1) & (F.size(as_member) == 1), F.lit(False))


def json_object(c: Column | str, schema: str) -> Column:
    """The fields of ``schema`` from a text that is exactly one JSON object; NULL for any other text.

    BIGINT fields take integers only, STRING fields any value as text. Of fields
    with one name the last counts.
    """
    return F.when(is_json(c) & _col(c).rlike("^[ \\t\\r\\n]*\\{"), F.from_json(_col(c), schema, STRICT_JSON))


def valid_utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; NULL if they are malformed."""
    return F.when(is_valid_utf8(c), _col(c).cast("string"))
