"""Shared fragments of the reference SQL kept beside each job.

The reference SQL states what a job returns in plain DuckDB SQL over the same
tables, registered as views under their table names; the test suite compares
each job with it.
"""

from vitrine.functions.text import DECIMAL_NUMBER, MISSING_TOKENS, PRICE_NOISE, WHITESPACE_CLASS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


MISSING_LIST = ", ".join(_quote(t) for t in MISSING_TOKENS)


def missing(col: str) -> str:
    """SQL test for a missing listing value."""
    return f"({col} IS NULL OR {col} IN ({MISSING_LIST}))"


def strip(expr: str) -> str:
    """SQL that strips Unicode white space from both ends."""
    return f"regexp_replace({expr}, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"


def root(expr: str) -> str:
    """SQL for the root category of a category path."""
    return strip(f"split_part({expr}, '/', 1)")


PRICE_TEXT = strip(
    "replace(replace(price, " + _quote(PRICE_NOISE[0]) + ", ''), " + _quote(PRICE_NOISE[1]) + ", '')")
PRICE_PATTERN = _quote(DECIMAL_NUMBER[1:-1])

CLASSIFIED_LISTINGS = f"""
SELECT *,
  CASE WHEN regexp_full_match(price_text, {PRICE_PATTERN}) THEN TRY_CAST(price_text AS DOUBLE) END AS price_value
FROM (SELECT *, {PRICE_TEXT} AS price_text FROM listings)
"""

REQUIRED = ("id", "product_name", "category", "product_description", "price", "location")

CLEAN_LISTINGS = f"""
SELECT row_idx, id, product_name, category, product_description, price_value AS price, location
FROM ({CLASSIFIED_LISTINGS})
WHERE {' AND '.join('NOT ' + missing(c) for c in REQUIRED)} AND price_value IS NOT NULL
"""

DICTIONARY = f"""
SELECT root_category, CAST(row_number() OVER (ORDER BY first_row) - 1 AS INTEGER) AS labels
FROM (SELECT {root('category')} AS root_category, min(row_idx) AS first_row
      FROM ({CLEAN_LISTINGS}) GROUP BY 1)
"""

TRAINING_ROWS = f"""
SELECT c.row_idx AS listing_row_idx, i.row_idx AS image_row_idx, i.id AS "Image", d.labels
FROM ({CLEAN_LISTINGS}) c
JOIN ({DICTIONARY}) d ON d.root_category = {root('c.category')}
JOIN product_images i ON i.product_id = c.id
"""
