"""Column expressions for phone numbers and call directions.

Two rule sets turn call records into caller-to-callee edges. They accept
different number ranges and read the direction label differently, so they
build different graphs and both are kept:

* Rule A tests the other party's raw text against mobile pattern A and reads
  the direction label by substring: a label containing the "was called" word
  gives other -> subscriber, one containing the "called" word gives
  subscriber -> other, a label containing both gives both edges.
* Rule B parses the other party as a number first (so a leading ``+`` or
  ``0`` is accepted), tests the plain decimal against mobile pattern B and
  reads the label by equality: exactly "was called" is incoming, anything
  else (NULL included) is outgoing.

All patterns end in ``\\z`` rather than ``$``: Java's ``$`` also matches before
a final newline, which would let ``"13800000000\\n"`` through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mobile number pattern A: prefixes 130-139, 145, 147, 150-159, 170, 176-178,
# 180-189 and 197, followed by eight digits.
MOBILE_PATTERN_A = r"^(1[358][0-9]|14[57]|17[0678]|197)[0-9]{8}\z"
# Mobile number pattern B: prefixes 130-149, 150-153, 155-159, 170-179, 180,
# 185-189, followed by eight digits.
MOBILE_PATTERN_B = r"^(1[347][0-9]|15[0-35-9]|18[05-9])[0-9]{8}\z"
# Text made only of ASCII digits.
DIGITS_ONLY = r"^[0-9]+\z"
# An optional plus sign, then ASCII digits: what a strict BIGINT parse accepts.
SIGNED_DIGITS = r"^\+?[0-9]+\z"
# Direction words of the call-detail export: "was called" (incoming) and
# "called" (outgoing).
WAS_CALLED = "被叫"
CALLED = "主叫"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits; NULL for NULL."""
    return _col(c).rlike(DIGITS_ONLY)


def parse_phone(c: Column | str) -> Column:
    """Optional ``+`` then ASCII digits, as BIGINT; NULL otherwise.

    Spark's own string-to-long cast trims spaces, so the text is checked
    against the strict pattern first.
    """
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def is_mobile_text(c: Column | str) -> Column:
    """Rule A's test: the raw text fully matches mobile pattern A."""
    return _col(c).rlike(MOBILE_PATTERN_A)


def is_mobile_number(c: Column | str) -> Column:
    """Rule B's test: the parsed number, written plainly, matches pattern B."""
    return parse_phone(c).cast("string").rlike(MOBILE_PATTERN_B)


def has_incoming_word(c: Column | str) -> Column:
    return _col(c).contains(WAS_CALLED)


def has_outgoing_word(c: Column | str) -> Column:
    return _col(c).contains(CALLED)


def is_incoming_exact(c: Column | str) -> Column:
    """Rule B's direction test; NULL labels count as outgoing."""
    return F.coalesce(_col(c) == F.lit(WAS_CALLED), F.lit(False))
