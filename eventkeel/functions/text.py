"""Whitespace tokenizing with Java ``String.split("\\s+")`` rules, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Java's \s defines it: space, tab, line feed, vertical tab, form feed and
# carriage return. No-break and em spaces are not white space and stay inside tokens.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
TRAILING_WHITESPACE = r"[ \t\n\x0B\f\r]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line: str | Column) -> Column:
    """Tokens of a line the way Java's ``split("\\s+")`` returns them.

    An empty line gives one empty token, leading white space gives an empty first token,
    trailing white space gives none, and a white-space-only line gives no tokens. Spark's
    ``split`` keeps trailing empty tokens, so trailing white space is cut first.
    """
    line = _col(line)
    stripped = F.regexp_replace(line, TRAILING_WHITESPACE, "")
    return F.when((stripped == "") & (line != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE_RUN)
    )


def words(line: str | Column) -> Column:
    """The non-empty tokens of a line: maximal runs of non-white-space characters."""
    return F.filter(F.split(_col(line), WHITESPACE_RUN), lambda t: t != "")


WHITESPACE_CHARS = " \t\n\x0b\f\r"


def strip_whitespace(text: str | Column) -> Column:
    """Cut surrounding white space (plain ``trim`` only cuts spaces; no regex is needed)."""
    return F.trim(_col(text), F.lit(WHITESPACE_CHARS))


def alike_key(name: str | Column) -> Column:
    """A name without spaces at its ends and with A-Z as a-z: equal for names that differ in nothing else."""
    return F.translate(F.trim(_col(name)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
