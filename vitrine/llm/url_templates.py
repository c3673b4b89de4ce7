"""URL filter: host rules first, then a tree of path templates per host.

Pages of one host form a tree of path segments. Numbers, dates and identifiers
in a segment become wildcards by their shape, and a branch whose children are
too many and too thin becomes one wildcard as well. Sibling branches whose
shares of bad examples do not differ by more than chance are merged. A
template is blocked when the smoothed share of good examples among its labelled
pages is too low; templates with few or no labels lean on their host, and hosts
on all pages of hosts with as good or bad a name. The labels come from the
pages themselves, so sections of one host can differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import lower_ascii, named
from vitrine.session import shared_root

DEPTH = 4  # path segments that templates tell apart; what follows counts for its branch
MIN_BRANCHES = 20  # children from which on a branch can be a wildcard
MIN_PAGES = 5  # a wildcard's children have fewer pages than this on average
STRENGTH = 5.0  # how many labelled pages the prior weighs
MIN_PURITY = 0.5
SURE = 2.0  # standard errors from which on a branch stands for itself

MAX_MARKS = 0.05  # share of a page's text that may be marks
MARKS = "#*$%|~^"

# Words that sites and their sections name themselves with when they carry spam, gambling, adult content or ad traffic.
BAD_WORDS = ("spam", "pills", "casino", "bets", "adult", "ads", "porn", "viagra", "payday", "warez")


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host_: Column, path_: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null where none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host_ == rule.host) | host_.endswith(f".{rule.host}")) & path_.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def bad_host(host_: Column) -> Column:
    """Whether a word of the host's name is in ``BAD_WORDS``."""
    return host_.rlike(rf"(?:^|[.-])(?:{'|'.join(BAD_WORDS)})(?:[.-]|$)")


def junk_text(html: Column) -> Column:
    """Whether more than ``MAX_MARKS`` of what a page shows are marks, without markup, scripts and entities."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", "")
    return named(shown, lambda t: F.length(t) - F.length(F.translate(t, MARKS, "")) > MAX_MARKS * F.length(t))


def bad_page(host_: Column, path_: Column, html: Column) -> Column:
    """A weak label: whether the host's name or the path has a word of ``BAD_WORDS``, or the page shows junk."""
    section = lower_ascii(path_).rlike(rf"[/._-](?:{'|'.join(BAD_WORDS)})(?:[/._-]|$)")
    return bad_host(host_) | section | F.coalesce(junk_text(html), F.lit(False))


def shape(path_: Column, depth: int = DEPTH) -> Column:
    """The first ``depth`` segments, with dates, numbers and long identifiers as wildcards."""
    segments = F.slice(F.filter(F.split(path_, "/"), lambda s: s != ""), 1, depth)
    wild = lambda s: F.regexp_replace(F.regexp_replace(s, r"(?i)[0-9a-f]{8,}(?:-[0-9a-f]{4,})*", "*"), r"\d+", "*")
    return F.transform(segments, wild)


def _rate(bad: str, labelled: str, prior: Column) -> Column:
    return (F.col(bad) + STRENGTH * prior) / (F.col(labelled) + STRENGTH)


def template_verdicts(pages: DataFrame, depth: int = DEPTH, min_purity: float = MIN_PURITY) -> DataFrame:
    """``(host, shape, template, purity, blocked)`` for every host and path shape in ``pages``.

    ``pages`` has ``host``, ``shape`` and ``bad``: true, false, or null for
    pages without a label.
    """
    shared_root(pages.sparkSession)
    counts = (F.sum("pages").alias("pages"), F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    # One row per host and shape from here on, however many pages a host has.
    tree = pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
    tree = tree.withColumn("template", F.col("shape")).checkpoint()
    for level in range(depth):
        branch = tree.withColumn("parent", F.slice("template", 1, level)).withColumn("name", F.get("template", F.lit(level)))
        children = branch.filter(F.col("name").isNotNull()).groupBy("host", "parent", "name").agg(*counts)
        parents = children.groupBy("host", "parent").agg(
            F.count("*").alias("branches"), F.sum("pages").alias("all_pages"), F.sum("labelled").alias("all_labelled"),
            F.sum("bad").alias("all_bad"))
        share = F.col("all_bad") / F.greatest("all_labelled", F.lit(1))
        # Bad pages expected in the branch if it were like its siblings, and how far chance alone may lead from that.
        chance = SURE * F.sqrt(F.col("labelled") * share * (1 - share)) + 0.5
        renamed = children.join(parents, ["host", "parent"]).select(
            "host", "parent", "name",
            F.when((F.col("branches") >= MIN_BRANCHES) & (F.col("all_pages") < MIN_PAGES * F.col("branches")), "*")
            .when((F.col("labelled") > 0) & (F.abs(F.col("bad") - F.col("labelled") * share) <= chance), "+")
            .otherwise(F.col("name")).alias("general"))
        tree = (branch.join(renamed, ["host", "parent", "name"], "left")
                .withColumn("template", F.when(F.col("general").isNull(), F.col("template")).otherwise(
                    F.concat("parent", F.array("general"), F.slice("template", level + 2, depth))))
                .select("host", "shape", "pages", "labelled", "bad", "template").checkpoint())
    suspicious = bad_host(F.col("host"))
    shares = {r[0]: r[1] / max(1, r[2]) for r in tree.groupBy(suspicious).agg(F.sum("bad"), F.sum("labelled")).collect()}
    overall = F.when(suspicious, shares.get(True, 0.0)).otherwise(shares.get(False, 0.0))
    hosts = tree.groupBy("host").agg(*counts).select("host", _rate("bad", "labelled", overall).alias("host_rate"))
    templates = (tree.groupBy("host", "template").agg(*counts).join(hosts, "host")
                 .select("host", "template", (1 - _rate("bad", "labelled", F.col("host_rate"))).alias("purity")))
    return (tree.select("host", "shape", "template").join(templates, ["host", "template"])
            .select("host", "shape", F.array_join("template", "/").alias("template"), "purity",
                    (F.col("purity") < min_purity).alias("blocked")).checkpoint())


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, label=bad_page, depth: int = DEPTH,
               min_purity: float = MIN_PURITY) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits,
    else that of the page's template. ``label`` makes a page's label from its
    host, path and ``html`` (null where ``pages`` lacks it): true for bad, null
    for unknown. Null and relative URLs have an empty
    host and path, and are judged as the one host that they share. Repeated
    rows count and are judged each for itself. Other columns are not read.
    """
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    read = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), html.alias("html"))
    read = read.withColumn("shape", shape(F.col("path"), depth))
    labelled = read.select("host", "shape", label(F.col("host"), F.col("path"), F.col("html")).alias("bad"))
    templates = template_verdicts(labelled, depth, min_purity)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return (read.join(templates, ["host", "shape"], "left").withColumn("_rule", rule)
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
                    "template", "purity"))
