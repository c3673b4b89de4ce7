"""Words of a text, the unit that the text operators count in.

A word is a longest run of characters other than the space and the control
characters from tab to carriage return. Non-breaking and other Unicode spaces
belong to words.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"  # besides the plain space


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for null and blank texts."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.coalesce(F.array_remove(F.split(text, " "), ""), F.array().cast("array<string>"))


def named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row.

    A separate column would not do: where a later filter needs the result, the
    optimizer copies that column's expression into every place that reads it,
    inside loops over an array too.
    """
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def byte_words(text: str | None) -> list[bytes]:
    """The words of ``text`` with A-Z in lower case, as UTF-8, for code that runs in Python.

    ``bytes.split`` and ``bytes.lower`` treat exactly the ASCII spaces and
    letters that ``words`` and ``lower_ascii`` do.
    """
    return text.encode().lower().split() if text else []
