"""Standard spellings for categories and locations, so that white space, capitals and typing errors no longer split them.

Only distinct texts are compared. Locations within a few typing errors of each
other are found by a similarity join: cut into one more stretch than errors are
allowed, the longer text must have a stretch that the other has as well, near the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import WHITESPACE_CLASS, strip_whitespace
from vitrine.session import shared_root

CHARACTERS_PER_EDIT = 10


def tidy(text) -> F.Column:
    """``text`` without white space at its ends, and with single spaces inside."""
    return strip_whitespace(F.regexp_replace(text, f"{WHITESPACE_CLASS}+", " "))


def usual_spelling(counted: DataFrame) -> DataFrame:
    """``(lower, value, n)``: for texts that differ in capitals only, the most frequent one, ties by byte order."""
    return counted.groupBy(F.lower("value").alias("lower")).agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("value"), F.sum("n").alias("n"))


def standard_categories(rows: DataFrame) -> DataFrame:
    """``(category, standard)`` for each distinct category path; parts of all levels share their spelling."""
    paths = rows.groupBy("category").agg(F.count("*").alias("n"))
    parts = paths.select("category", "n", F.posexplode(F.transform(F.split("category", "/", -1), tidy)).alias("pos", "value"))
    usual = usual_spelling(parts.groupBy("value").agg(F.sum("n").alias("n"))).select("lower", F.col("value").alias("usual"))
    return (parts.withColumn("lower", F.lower("value")).join(usual, "lower").groupBy("category")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "usual"))), lambda p: p["usual"]), " / ").alias("standard")))


def similar_texts(texts: DataFrame) -> DataFrame:
    """``(a, b, edits)``: pairs of different texts, each pair once, with at most one edit per full ten characters of the longer one.

    ``texts`` has one column ``t`` of distinct texts.
    """
    edits = lambda length: F.floor(length / CHARACTERS_PER_EDIT).cast("int")
    start = lambda length, i: F.floor(length * i / (edits(length) + 1)).cast("int")
    stretch = lambda t, length, i, shift: F.struct(
        length.alias("length"), i.alias("i"), F.substring(t, start(length, i) + shift + 1, start(length, i + 1) - start(length, i)).alias("s"))
    sized = texts.select("t", F.length("t").alias("n"))
    numbers = lambda a, b: F.sequence(a, b)
    zero = F.lit(0)
    longer = sized.filter(F.col("n") >= CHARACTERS_PER_EDIT).select(F.col("t").alias("a"), F.explode(
        F.transform(numbers(zero, edits(F.col("n"))), lambda i: stretch(F.col("t"), F.col("n"), i, zero))).alias("key"))
    # A text can be shorter than its partner by as many characters as edits are allowed for the partner's length.
    lengths = F.filter(numbers(F.col("n"), F.col("n") + edits(F.col("n")) + 2), lambda m: (m - F.col("n") <= edits(m)) & (edits(m) > 0))
    keys = F.flatten(F.transform(lengths, lambda m: F.flatten(F.transform(numbers(zero, edits(m)), lambda i: F.transform(
        F.filter(numbers(-edits(m), edits(m)), lambda shift: start(m, i) + shift >= 0), lambda shift: stretch(F.col("t"), m, i, shift))))))
    other = sized.select(F.col("t").alias("b"), F.explode(F.array_distinct(keys)).alias("key"))
    near = longer.join(other, "key").filter((F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))).select("a", "b").distinct()
    return near.withColumn("edits", F.levenshtein("a", "b")).filter(F.col("edits") <= edits(F.length("a")))


def without_typing_errors(spellings: DataFrame) -> DataFrame:
    """``(lower, standard)`` for the texts of ``usual_spelling`` that a more frequent, similar one replaces.

    By falling frequency, ties by byte order, each text becomes standard unless it is similar to one that already is. Texts are decided
    as soon as all their more frequent neighbours are; each step is a join.
    """
    place = spellings.select("lower", F.struct((-F.col("n")).alias("n"), "value").alias("place"))
    pairs = similar_texts(spellings.select(F.col("lower").alias("t")))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "edits"))
    links = (both.join(place.withColumnRenamed("lower", "a").withColumnRenamed("place", "place_a"), "a")
             .join(place.withColumnRenamed("lower", "b").withColumnRenamed("place", "place_b"), "b")
             .filter("place_b < place_a").select("a", "b", "edits", "place_b").checkpoint())
    decided = links.select(F.col("b").alias("t")).join(links.select(F.col("a").alias("t")), "t", "left_anti").distinct().withColumn("standard", F.lit(True)).checkpoint()
    while True:
        open_links = links.join(decided.select(F.col("t").alias("a")), "a", "left_anti").join(decided.withColumnRenamed("t", "b"), "b", "left")
        new = (open_links.groupBy(F.col("a").alias("t"))
               .agg(F.coalesce(F.bool_or("standard"), F.lit(False)).alias("taken"), F.count_if(F.col("standard").isNull()).alias("waiting"))
               .filter("taken or waiting = 0").select("t", (~F.col("taken")).alias("standard"))).checkpoint()
        if new.isEmpty():
            break
        decided = decided.unionByName(new).checkpoint()
    return (links.join(decided.filter("standard").select(F.col("t").alias("b")), "b").groupBy(F.col("a").alias("lower"))
            .agg(F.min_by(F.col("place_b")["value"], F.struct("edits", "place_b")).alias("standard")))


def standardise(rows: DataFrame) -> DataFrame:
    """``(row_idx, id, category, location)`` of clean listing rows with standard categories and locations."""
    shared_root(rows.sparkSession)
    places = rows.groupBy("location").agg(F.count("*").alias("n")).withColumn("value", tidy(F.col("location")))
    spellings = usual_spelling(places.groupBy("value").agg(F.sum("n").alias("n"))).checkpoint()
    corrected = spellings.join(without_typing_errors(spellings), "lower", "left").select("lower", F.coalesce("standard", "value").alias("place"))
    locations = places.withColumn("lower", F.lower("value")).join(corrected, "lower").select("location", "place")
    return (rows.select("row_idx", "id", "category", "location").join(standard_categories(rows), "category").join(locations, "location")
            .select("row_idx", "id", F.col("standard").alias("category"), F.col("place").alias("location")))
