"""Text expressions: trimming, clipping to a declared width and forbidden-pattern search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a data value may not hold: ` ; . * + % $ # @ ! ? |
FORBIDDEN_CHARACTERS = "`;.*+%$#@!?|"
# SQL keywords a data value may not hold, matched as substrings in any ASCII letter case.
FORBIDDEN_KEYWORDS = ["alter", "create", "delete", "drop", "execute", "insert", "merge",
                      "update", "union"]


def forbidden_pattern() -> str:
    """One alternation holding the character class and every keyword."""
    chars = "[" + "".join("\\" + c if c in "\\]^-[" else c for c in FORBIDDEN_CHARACTERS) + "]"
    return f"{chars}|(?i:{'|'.join(FORBIDDEN_KEYWORDS)})"


def trim_text(column: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, case and Unicode form stay."""
    col = F.col(column) if isinstance(column, str) else column
    return F.trim(col, F.lit(" "))


def clip_text(column: Column | str, width: int) -> Column:
    """First ``width`` Unicode code points of the text (NULL stays NULL)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.substring(col, 1, width)


def holds_forbidden(column: Column | str) -> Column:
    """True when the text holds a forbidden character or keyword; NULL for NULL."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(forbidden_pattern())


def regex_position(column: Column | str, pattern: str) -> Column:
    """1-based code-point index where the first match of ``pattern`` starts, 0 if none.

    The prefix before the leftmost match is extracted and measured, so the
    position counts code points even when the text holds characters outside
    the Basic Multilingual Plane.
    """
    col = F.col(column) if isinstance(column, str) else column
    prefix = F.regexp_extract(col, f"(?s)^(.*?)(?:{pattern})", 1)
    return (F.when(col.isNull(), F.lit(None).cast("int"))
            .when(col.rlike(pattern), (F.length(prefix) + 1).cast("int"))
            .otherwise(F.lit(0)))
