"""Standard categories and locations against a plain, sequential version."""

import re
from collections import Counter

import pytest

from tests.helpers import data_dir
from vitrine.functions.text import WHITESPACE_CLASS
from vitrine.operators.standards import standardise
from vitrine.plans.listings import cleaned

SPACE = re.compile(re.sub(r"\\x\{([0-9A-F]+)\}", lambda m: f"\\u{int(m[1], 16):04x}", WHITESPACE_CLASS) + "+")


def _tidy(text):
    return SPACE.sub(" ", text).strip(" ")


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _usual(counts):
    best = {}
    for value, n in sorted(counts.items(), key=lambda c: (-c[1], c[0].encode())):
        best.setdefault(value.lower(), value)
    return best


def _expected(rows):
    parts = _usual(Counter(_tidy(p) for r in rows for p in r.category.split("/")))
    places = _usual(Counter(_tidy(r.location) for r in rows))
    counts = Counter(places[_tidy(r.location).lower()] for r in rows)
    standard, replaced = [], {}
    for place, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0].encode())):
        near = [(d, i) for i, s in enumerate(standard)
                if abs(len(s) - len(place)) <= 9 and (d := _edits(s.lower(), place.lower())) <= max(len(s), len(place)) // 10]
        if near:
            replaced[place] = standard[min(near)[1]]
        else:
            standard.append(place)
    place = lambda r: places[_tidy(r.location).lower()]
    return sorted((r.row_idx, r.id, " / ".join(parts[_tidy(p).lower()] for p in r.category.split("/")), replaced.get(place(r), place(r))) for r in rows)


def _check(spark, frame):
    rows = frame.collect()
    found = standardise(frame)
    assert sorted(map(tuple, found.collect())) == _expected(rows)
    return found


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_listings_match_the_sequential_version(spark, scale):
    _check(spark, cleaned(spark, data_dir(scale)))


def test_chains_of_similar_places(spark):
    # Made-up typing errors, in chains whose middle is similar to both ends.
    places = ["Kingsbridge", "kingsbridge", "Kingsbridgee", "Kingsbrdgee", "Kingsbrdge", " Kings  bridge", "Lower Oldtown, Westvale", "Lowr Oldtown, Westvle",
              "Lowr Oldtwn, Westvle", "Lower Oldtown,\tWestvale", "Bath", "Bat", "", "Lower Oldtown, Westvalexx"]
    rows = [(i * 100 + k, str(i), " Home /home/ /HOME", p) for i, p in enumerate(places) for k in range(1 + (i * 7) % 5)]
    found = _check(spark, spark.createDataFrame(rows, "row_idx long, id string, category string, location string")).checkpoint()
    assert sorted(map(tuple, standardise(found).collect())) == sorted(map(tuple, found.collect()))
    assert standardise(found.limit(0)).count() == 0
