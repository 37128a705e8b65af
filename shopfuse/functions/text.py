"""Column functions that normalise scraped listing text.

All of them map null to null, except ``merge_fragments`` which, like
``concat_ws``, skips nulls and gives ``''`` when every fragment is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def delete_chars(c: Column, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(c, chars, "")


def regex_replace(c: Column, pattern: str, replacement: str = "") -> Column:
    """Global Java-regex replacement."""
    return F.regexp_replace(c, pattern, replacement)


def literal_replace(c: Column, search: str, replacement: str = "") -> Column:
    """Replace every occurrence of a literal string."""
    return F.replace(c, F.lit(search), F.lit(replacement))


def text_before(c: Column, delimiter: str) -> Column:
    """The text before the first ``delimiter``; the whole text if it is absent."""
    return F.substring_index(c, delimiter, 1)


def merge_fragments(*cols: Column) -> Column:
    """Join fragments with one space, skipping nulls."""
    return F.concat_ws(" ", *cols)


def piece_after(c: Column, separator_regex: str, index: int = 1) -> Column:
    """The ``index``-th piece of ``c`` split on a regex; null when there is none."""
    return F.get(F.split(c, separator_regex), index)


def strip_residue(c: Column, label_separator: bool = False) -> Column:
    """The common tail of every cleaning recipe.

    Deletes one leading newline and all double quotes, optionally every ': '
    label residue, the registered and trade mark signs, and trims spaces
    (tabs and newlines stay).
    """
    out = F.regexp_replace(c, '^\n|"', "")
    if label_separator:
        out = F.replace(out, F.lit(": "), F.lit(""))
    out = F.translate(out, "®™", "")
    return F.trim(out)


def blank_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def digits_to_bigint(c: Column) -> Column:
    """A text of one or more ASCII digits as a bigint, else null (also on overflow)."""
    return F.when(c.rlike(r"\A[0-9]+\z"), c.try_cast("bigint"))
