"""Listing export cleaning: quarantine incomplete or unpriced rows, parse prices,
and merge re-exported listings so the latest export row wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import is_missing, parse_price

# Columns that must all be present for a listing to be kept, in the order the
# rejection reason reports them.
REQUIRED_COLUMNS = ("id", "product_name", "category", "product_description", "price", "location")
CLEAN_COLUMNS = ("row_idx", "id", "product_name", "category", "product_description", "price", "location")


TEXT_COLUMNS = ("id", "product_name", "category", "product_description", "location")


def drop_index_column(df: DataFrame, names: tuple[str, ...] = ("_c0", "Unnamed: 0")) -> DataFrame:
    """Drop an exported index column (a blank first CSV header reads as ``_c0``) if present."""
    return df.drop(*[c for c in names if c in df.columns])


def cast_text_columns(df: DataFrame, columns: tuple[str, ...] = TEXT_COLUMNS) -> DataFrame:
    """Cast whichever of the listing text columns exist to string."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns if c in df.columns})


def drop_incomplete_rows(df: DataFrame, columns: tuple[str, ...] = REQUIRED_COLUMNS, present: Column | None = None) -> DataFrame:
    """Drop rows with a missing value (NULL or a missing-value token) in any of ``columns``.

    ``present``, an array of names, says which columns a row's source has; the others cannot be missing from it.
    """
    for c in [c for c in columns if c in df.columns]:
        missing = is_missing(c) if present is None else is_missing(c) & F.array_contains(present, c)
        df = df.filter(~missing)
    return df


def rejection_reason(price_value: Column) -> Column:
    """First reason a raw row fails cleaning, or NULL for a row that is kept."""
    checks = [F.when(is_missing(c), F.lit(f"missing_{c}")) for c in REQUIRED_COLUMNS]
    checks.append(F.when(price_value.isNull(), F.lit("bad_price")))
    return F.coalesce(*checks)


def classify_listings(raw: DataFrame) -> DataFrame:
    """Raw export rows with ``price_value`` (parsed) and ``reason`` (NULL when kept).

    One narrow pass: the clean table and the quarantine table are both filters of
    this frame, so a job that writes both can cache it once.
    """
    parsed = raw.withColumn("price_value", parse_price("price"))
    return parsed.withColumn("reason", rejection_reason(F.col("price_value")))


def clean_listings(raw: DataFrame) -> DataFrame:
    """Keep complete rows whose price parses; ``price`` becomes a double.

    Repeated listings (re-exports) stay: one output row per kept input row.
    """
    return (
        classify_listings(raw)
        .filter(F.col("reason").isNull())
        .select("row_idx", "id", "product_name", "category", "product_description",
                F.col("price_value").alias("price"), "location")
    )


def clean_exports(records: DataFrame, present: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean listing rows from raw exports whose files differ in their columns.

    ``present`` names the array column that says which columns a record's file
    has. A listing column that the file lacks drops no row and is null; records with none of
    the listing columns are no listings. Returns ``extra`` and the listing columns, ``price`` as a double.
    """
    has = lambda c: F.array_contains(present, c)
    rows = cast_text_columns(drop_index_column(records))
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in REQUIRED_COLUMNS if c not in rows.columns})
    rows = drop_incomplete_rows(rows.filter(F.arrays_overlap(present, F.array(*map(F.lit, REQUIRED_COLUMNS)))), present=F.col(present))
    priced = rows.withColumn("price", parse_price("price")).filter(F.col("price").isNotNull() | ~has("price"))
    return priced.select(*extra, *REQUIRED_COLUMNS)


def rejected_listings(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops, each with the first reason it fails."""
    return (
        classify_listings(raw)
        .filter(F.col("reason").isNotNull())
        .select("row_idx", "reason")
    )


def latest_listings(clean: DataFrame, key: str = "id", order: str = "row_idx") -> DataFrame:
    """One row per ``key``: the clean row with the greatest ``order``.

    An aggregation rather than a window, so a listing exported many times is
    reduced on the map side before the shuffle. The result does not depend on
    how the input was batched or how often a batch was applied.
    """
    others = [c for c in clean.columns if c != key]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return (
        clean.groupBy(key)
        .agg(latest.alias("_row"))
        .select(*[F.col("_row")[c].alias(c) if c != key else F.col(key) for c in clean.columns])
    )


def upsert_listings(table: DataFrame | None, batch: DataFrame, key: str = "id",
                    order: str = "row_idx") -> DataFrame:
    """Merge a batch of clean rows into a listing table keyed by ``key``.

    The greater ``order`` value wins, so re-applying a batch, or applying
    batches out of order, leaves the same table.
    """
    merged = batch if table is None else table.unionByName(batch)
    return latest_listings(merged, key, order)
