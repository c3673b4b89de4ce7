"""Column functions for listing text: missing values, prices and root categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that pandas' CSV reader treats as missing by default; a listing
# value equal to one of them (exactly, no trimming) counts as absent.
MISSING_TOKENS = (
    "", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Unicode white space as Python's str.strip() removes it, written as a regex
# class that both Java regexes and RE2 accept.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A plain decimal number: optional sign, digits with optional fraction (".5" and
# "5." count), optional exponent. Infinity and NaN spellings do not match.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters removed from a price before parsing.
PRICE_NOISE = "£,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str) -> Column:
    """True when the value is null or one of the missing-value tokens."""
    c = _col(c)
    # Compare as text, so a numeric column is checked without casting the tokens.
    return c.isNull() | c.cast("string").isin(*MISSING_TOKENS)


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces...)."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(_col(c), pattern, "")


def parse_price(c: Column | str) -> Column:
    """Asking price text to a double: drop '£' and ',', then parse a decimal number.

    Anything that is not a plain decimal number after trimming white space gives
    NULL: 'Free', '$40', 'NaN', 'inf', '5d', an empty string. Zero and negative
    prices parse normally.
    """
    text = strip_whitespace(F.translate(_col(c), PRICE_NOISE, ""))
    return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))


def root_category(c: Column | str) -> Column:
    """Text before the first '/', white-space stripped; case and inner spaces kept."""
    return strip_whitespace(F.substring_index(_col(c), "/", 1))
