"""Line-first cleaning of documents, in built-in column expressions only.

Each line is held against three rules: punctuation (a sentence ends in a mark
and is not littered with symbols), navigation (menus, breadcrumbs, link bars)
and boilerplate (licences, consent banners, calls to subscribe). Failing lines
are removed; a document that loses too much of its text is rejected. Figures
about the whole text decide before that: too few words, or too many words in
repeated phrases, reject a document whatever its lines look like.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import named, words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of the words, in three-word phrases found twice or more
MAX_LOST = 0.4  # share of a text's characters that removed lines may hold

MARKS = "#*$%&|<>!"
MAX_MARKS = 0.08  # share of a line's characters that may be marks
MENU_SEPARATORS = (" | ", " > ", " » ", " · ", " • ")

# A sentence's closing mark, with closing quotes or brackets after it.
SENTENCE_END = r"""[.!?…:;。！？]["'”’»)\]]*\s*$"""
# Phrases of licences, legal notices, consent banners and calls to subscribe, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "copyright ©", "copyright (c)", "terms of use",
    "terms of service", "privacy policy", "cookie policy", "cookie settings", "we use cookies",
    "subscribe to our newsletter", "sign up for our newsletter", "enable javascript",
)


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c)), characters, text)


def _repeated_words(w: Column) -> Column:
    """Words covered by three-word phrases that occur twice or more in the words ``w``."""
    phrases = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
        F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at"))))

    def covered(p):  # sorted by hash, so repeats are neighbours
        same = lambda i, j: F.coalesce(F.get(p, i)["h"] == F.get(p, j)["h"], F.lit(False))
        at = F.sort_array(F.transform(F.filter(p, lambda _, i: same(i, i - 1) | same(i, i + 1)), lambda x: x["at"]))
        # Positions ascend: each phrase adds the words that the one before it did not cover.
        return F.aggregate(at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")), lambda seen, i: F.struct(
            i.alias("last"), (seen["n"] + F.least(F.lit(3), i - seen["last"])).alias("n")))["n"]
    return F.when(F.size(w) >= 3, named(phrases, covered)).otherwise(0).cast("long")


def failing_rule(line: Column) -> Column:
    """Name of the first rule that ``line`` fails, or null; blank lines fail none."""
    length = F.length(line)
    separators = reduce(lambda n, s: n + (length - F.length(F.replace(line, F.lit(s)))) / len(s), MENU_SEPARATORS, F.lit(0))
    spaces = length - F.length(F.replace(line, F.lit(" ")))
    return (F.when(~line.rlike(r"\S"), F.lit(None).cast("string"))
            .when(named(F.lower(line), lambda low: reduce(lambda a, b: a | b, [low.contains(p) for p in BOILERPLATE])),
                  F.lit("boilerplate"))
            .when(separators >= 3, F.lit("navigation"))
            .when(length - F.length(_without(line, MARKS)) > MAX_MARKS * length, F.lit("punctuation"))
            .when(line.rlike(SENTENCE_END), F.lit(None).cast("string"))
            .when(spaces < 3, F.lit("navigation"))  # a label, not a sentence
            .when(~line.rlike(r"[.!?,]\s"), F.lit("punctuation")))


def line_quality(text: Column, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                 max_lost: float = MAX_LOST) -> Column:
    """What the rules make of ``text``, as a struct.

    Fields: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines equal to an earlier one),
    ``n_repeat_words``, ``base_failed``, ``kept``, ``clean_text`` (the text
    without failing lines), ``n_removed_lines`` and ``lost`` (share of the
    words' characters in removed lines).

    Null, empty and blank texts have no words, so they fail. A null text has a
    null ``clean_text``.
    """
    solid = lambda s: F.coalesce(F.length(_without(s, " \t\n\x0b\x0c\r")), F.lit(0)).cast("long")
    full = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    judged = F.transform(F.split(text, "\n"), lambda line: F.struct(line.alias("line"), failing_rule(line).alias("rule")))
    only = lambda lines, keep: F.transform(F.filter(lines, keep), lambda x: x["line"])
    counts = named(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w).alias("repeated")))
    lines = named(judged, lambda ls: F.struct(
        F.array_join(only(ls, lambda x: x["rule"].isNull()), "\n").alias("clean"),
        only(ls, lambda x: x["rule"].isNotNull()).alias("gone")))
    figures = F.struct(
        counts.alias("words"), lines.alias("lines"), solid(text).alias("chars"),
        named(full, lambda ls: F.coalesce(F.size(ls) - F.size(F.array_distinct(ls)), F.lit(0)).cast("long")).alias("repeats"))

    def verdict(f):
        n, repeated, gone = f["words"]["n"], f["words"]["repeated"], f["lines"]["gone"]
        failed = (n < min_words) | (100 * repeated > max_repeated_percent * n)
        lost = F.when(f["chars"] > 0, solid(F.array_join(gone, "")) / f["chars"]).otherwise(F.lit(0.0))
        return F.struct(
            n.alias("n_words"), f["chars"].alias("word_chars"),
            F.coalesce(F.length(text) - F.length(_without(text, SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            f["repeats"].alias("n_dup_lines"), repeated.alias("n_repeat_words"), failed.alias("base_failed"),
            (~failed & (lost <= max_lost)).alias("kept"), f["lines"]["clean"].alias("clean_text"),
            F.coalesce(F.size(gone), F.lit(0)).alias("n_removed_lines"), lost.alias("lost"))
    return named(figures, verdict)


def clean_documents(docs: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the cleaned text in place of ``text``.

    Repeated rows are judged each for itself; all other columns pass through.
    """
    # A generator yields a row only for kept documents and computes the struct once; a filter would do it twice.
    kept = F.filter(F.array(line_quality(F.col(text), **limits)), lambda q: q["kept"])
    others = [c for c in docs.columns if c != text]
    cleaned = docs.select(*others, F.explode(kept).alias("_quality"))
    return cleaned.select(*[F.col("_quality.clean_text").alias(text) if c == text else F.col(c) for c in docs.columns])


def document_quality(docs: DataFrame) -> DataFrame:
    """One row per document: its text figures and whether it is kept."""
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
              "n_removed_lines", "lost")
    judged = docs.select("doc_id", line_quality(F.col("text")).alias("q"))
    return judged.select("doc_id", *[F.col("q")[c].alias(c) for c in fields])
