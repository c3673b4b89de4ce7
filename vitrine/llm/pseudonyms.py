"""Format-preserving pseudonyms for personal data, in built-in column expressions only.

Numbers and dates that pass their check (card check digits, address octets,
real calendar days) go through a keyed Feistel network over exactly the values
of their format: a card number becomes another valid card number, a day another
day. Under one key equal values always get equal pseudonyms, so records stay
linked across documents, and different values never share one. The name before
the @ of an e-mail address has no such format and becomes a keyed digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import named

ROUNDS = 10

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}@[\p{L}\p{N}.-]{1,253}\.\p{L}{2,}"  # no repeated group: each repetition would take room on the stack
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d\.[01]\d\.(?:19|20)\d\d)(?![\d/-]|\.\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
PHONE = r"(?<![\d+])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|(?<![\d+])\+\d(?:(?:[ ./-]?\(|\)[ ./-]?|[ ./-])?\d){6,14}(?!\d)"
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"  # calling codes of one, two and three digits
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
PERSONAL = "|".join(f"(?:{p})" for p in (EMAIL, DATE, ADDRESS, SOCIAL, PHONE, CARD))

FIRST_DAY = "1900-01-01"
DAYS = (17, 4297)  # their product is the number of days from 1900 to 2099


def permuted(left: Column, right: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """A keyed permutation of the pairs with ``left < sizes[0]`` and ``right < sizes[1]``, as a struct (left, right)."""
    def value(i, half):
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[F.lit(s).cast("string") for s in sizes],
                                    i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")

    def one_round(pair, i):
        x, y = pair["left"], pair["right"]
        return F.when(i % 2 == 0, F.struct(((x + value(i, y)) % F.lit(sizes[0])).cast("long").alias("left"), y.alias("right"))).otherwise(
            F.struct(x.alias("left"), ((y + value(i, x)) % F.lit(sizes[1])).cast("long").alias("right")))
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, r"\D", "")


def _card_number(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    return F.call_function("luhn_check", digits)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another number with as many digits; up to 18."""
    half = F.floor(F.length(digits) / 2).cast("int")
    power = lambda n: F.pow(F.lit(10), n).cast("long")
    rest = F.length(digits) - half
    pair = permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), (power(half), power(rest)), key, kind)
    return named(pair, lambda p: F.concat(F.lpad(p["left"].cast("string"), half, "0"), F.lpad(p["right"].cast("string"), rest, "0")))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in order by ``digits``."""
    at = lambda i: F.substring(shape, i, F.lit(1))
    nth = lambda i: F.length(_digits(F.substring(shape, F.lit(1), i)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: F.when(
        at(i).rlike(r"\d"), F.substring(digits, nth(i), F.lit(1))).otherwise(at(i))), "")


def _card(found: Column, key: str) -> Column:
    def other(number):
        body = _permuted_digits(F.substring(number, F.lit(1), F.length(number) - 1), key, "card")
        return named(body, lambda b: F.concat(b, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: _card_number(
            F.concat(b, d.cast("string"))))[0].cast("string")))
    return F.when(_card_number(_digits(found)), _refilled(found, named(_digits(found), other))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the national number changes."""
    def other(number):
        tail = F.when(found.startswith("+"), F.length(number) - F.length(F.regexp_extract(number, COUNTRY, 0))).otherwise(10)
        return F.concat(F.substring(number, F.lit(1), F.length(number) - tail),
                        _permuted_digits(F.substring(number, F.length(number) - tail + 1, tail), key, "phone"))
    return _refilled(found, named(_digits(found), other))


def _address(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("long"))
    pair = permuted(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (1 << 16, 1 << 16), key, "address")
    joined = named(pair, lambda p: F.concat_ws(".", *[x.cast("string") for x in (
        F.floor(p["left"] / 256), p["left"] % 256, F.floor(p["right"] / 256), p["right"] % 256)]))
    return F.when(F.forall(octets, lambda o: o <= 255), joined).otherwise(found)


def _date(found: Column, key: str) -> Column:
    dotted = found.contains(".")
    iso = F.when(dotted, F.concat_ws("-", F.substring(found, 7, 4), F.substring(found, 4, 2), F.substring(found, 1, 2))).otherwise(found)
    day = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))

    def other(n):
        pair = permuted(F.floor(n / DAYS[1]), n % DAYS[1], DAYS, key, "date")
        new = named(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["left"] * DAYS[1] + p["right"]).cast("int")))
        return F.when(dotted, F.date_format(new, "dd.MM.yyyy")).otherwise(F.date_format(new, "yyyy-MM-dd"))
    # A day that the calendar lacks is not a date and stays.
    return named(day, lambda n: F.when(n.isNull(), found).otherwise(other(n)))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; the match itself where it fails its check."""
    digest = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(found)), 256), 1, 16)
    return (F.when(found.contains("@"), F.concat(F.lit("user-"), digest, F.lit("@"), F.substring_index(found, "@", -1)))
            .when(found.rlike(f"^(?:{DATE})$"), _date(found, key))
            .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
            .when(found.rlike(f"^(?:{SOCIAL})$"), _refilled(found, _permuted_digits(_digits(found), key, "social")))
            .when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
            .otherwise(_card(found, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", replaced: str = "n_replaced") -> DataFrame:
    """Every row of ``docs`` with pseudonyms in ``text``, and the number of replaced values in ``replaced``.

    The whole text is searched. Null texts stay null with no replacements;
    texts without personal data come back as they are. Other columns pass
    through; one named ``replaced`` is overwritten. The key is part of the
    query plan: keep plans and event logs as safe as the key.
    """
    found, changed = F.col("_pseudonyms_found"), F.col("_pseudonyms_new")
    out = (docs.withColumn("_pseudonyms_found", F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
           .withColumn("_pseudonyms_new", F.transform(found, lambda m: pseudonym(m, key))))
    # What lies between the matches, with one stretch more than there are matches.
    between = F.split(F.col(text), PERSONAL, -1)
    rebuilt = F.array_join(F.zip_with(between, changed, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    count = F.size(F.filter(F.zip_with(found, changed, lambda a, b: a != b), lambda x: x))
    return (out.withColumn(text, F.when(F.size(found) > 0, rebuilt).otherwise(F.col(text)))
            .withColumn(replaced, F.when(F.size(found) > 0, count).otherwise(0).cast("long"))
            .drop("_pseudonyms_found", "_pseudonyms_new"))
