"""Pseudonyms for personal data that keep its format.

Numbers and dates are found, checked, and replaced by others of the same kind through a keyed Feistel
permutation: card numbers keep a right check digit, addresses stay addresses, and dates stay dates. As
the permutation depends on the value and the key alone, equal values stay equal across documents, and
different ones stay different. Everything is made of built-in column functions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])",
    "slashes": r"(?<![0-9/])[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}(?![0-9/])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?![0-9A-Za-z])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())


def keyed_number(secret: str, *parts: Column) -> Column:
    """A number below 2**52 that depends on ``secret`` and ``parts``."""
    digest = F.sha2(F.concat_ws("|", F.lit(secret), *(p.cast("string") for p in parts)).cast("binary"), 256)
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, secret: str) -> Column:
    """The pair ``left`` below ``left_size``, ``right`` below ``right_size``, as another such pair. Each
    round shifts one half by a keyed number that the other half chooses, so no two pairs meet."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def turn(pair: Column, i: Column) -> Column:
        l, r = pair["l"], pair["r"]
        even = F.struct(F.pmod(l + keyed_number(secret, i, left_size, right_size, r), left_size.cast("long")).alias("l"), r.alias("r"))
        odd = F.struct(l.alias("l"), F.pmod(r + keyed_number(secret, i, left_size, right_size, l), right_size.cast("long")).alias("r"))
        return F.when(i % 2 == 0, even).otherwise(odd)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def permuted_digits(digits: Column, secret: str) -> Column:
    """As many digits again."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    pair = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(n - half), secret)
    # One more transform names the pair, so that it is worked out once.
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0")))[0]


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in turn."""
    before = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), F.lit("[^0-9]"), F.lit("")))
    spread = F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(digits, before(i), F.lit(1))).otherwise(c))
    return F.array_join(spread, "")


def new_card(value: Column, secret: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    body = F.concat(F.substr(digits, F.lit(1), F.lit(1)), permuted_digits(F.substr(digits, F.lit(2), n - 2), secret))
    closed = lambda b: F.filter(F.transform(F.array(*map(F.lit, "0123456789")), lambda d: F.concat(b, d)), lambda c: F.call_function("luhn_check", c))[0]
    return in_format(value, F.transform(F.array(body), closed)[0])


def new_number(value: Column, secret: str, kept: Column) -> Column:
    """All digits but the first ``kept`` are permuted."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return in_format(value, F.concat(F.substr(digits, F.lit(1), kept), permuted_digits(F.substr(digits, kept + 1), secret)))


def new_address(value: Column, secret: str) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), secret)
    show = lambda p: F.concat_ws(".", *(x.cast("string") for h in ("l", "r") for x in (F.shiftright(p[h], 8), p[h] % 256)))
    return F.transform(F.array(pair), show)[0]


def new_date(value: Column, form: str, secret: str, after: int = 0) -> Column:
    """A day from 1900 to 2099. Leap days, 49 in that time, are permuted among themselves, and other
    days as a year and one of 365 days, or of those after day ``after`` (up to 27) of their months."""
    day = F.try_to_date(value, form)
    leap = F.date_format(day, "MM-dd") == "02-29"
    in_year = F.datediff(F.to_date(F.concat(F.lit("2001-"), F.date_format(day, "MM-dd"))), F.lit("2001-01-01").cast("date"))
    index = ((F.year(day) - 1904) / 4).cast("int")
    common = permuted(F.year(day) - 1900, in_year - after * F.month(day), F.lit(200), F.lit(365 - 12 * after), secret)
    rare = permuted((index / 7).cast("int"), index % 7, F.lit(7), F.lit(7), secret)
    begins = [(date(2001, m, 1) - date(2001, 1, 1)).days - after * (m - 1) for m in range(1, 13)]  # of months, without the days left out
    left_out = lambda r: after * sum((r >= b).cast("int") for b in begins) if after else F.lit(0)
    month_day = lambda p: F.date_format(F.date_add(F.lit("2001-01-01").cast("date"), (p["r"] + left_out(p["r"])).cast("int")), "MM-dd")
    usual = F.transform(F.array(common), lambda p: F.concat_ws("-", (p["l"] + 1900).cast("string"), month_day(p)))[0]
    leaps = F.transform(F.array(rare), lambda p: F.concat((1904 + 4 * (7 * p["l"] + p["r"])).cast("string"), F.lit("-02-29")))[0]
    return F.date_format(F.when(leap, leaps).otherwise(usual).cast("date"), form)


def new_email(value: Column, secret: str) -> Column:
    """The same length and domain, with letters in place of the name."""
    name = F.substring_index(value, "@", 1)
    letters = F.translate(F.sha2(F.concat(F.lit(secret), F.lower(value)).cast("binary"), 256), "0123456789", "ghijklmnop")
    return F.concat(F.substr(letters, F.lit(1), F.greatest(F.length(name), F.lit(8))), F.lit("@"), F.substring_index(value, "@", -1))


def kind_of(value: Column) -> Column:
    """The kind of a match that is valid, or null."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    whole = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    octets = F.forall(F.split(value, r"\."), lambda x: x.try_cast("int") < 256)
    return (
        F.when(value.contains("@"), "email")
        .when(whole("address"), F.when(octets, "address"))
        .when(whole("date"), F.when(F.try_to_date(value, "yyyy-MM-dd").isNotNull(), "date"))
        .when(whole("slashes"), F.when(F.try_to_date(value, "dd/MM/yyyy").isNotNull(), "day_first").when(F.try_to_date(value, "MM/dd/yyyy").isNotNull(), "month_first"))
        .when(whole("social"), "social")
        .when(whole("card") & F.call_function("luhn_check", digits), "card")
        .when(whole("phone"), "phone")
    )


def pseudonym(value: Column, kind: Column, secret: str) -> Column:
    return (
        F.when(kind == "email", new_email(value, secret))
        .when(kind == "address", new_address(value, secret))
        .when(kind == "date", new_date(value, "yyyy-MM-dd", secret))
        .when(kind == "day_first", new_date(value, "dd/MM/yyyy", secret))
        # Their days stay above 12, so that none becomes a date that reads day first.
        .when(kind == "month_first", new_date(value, "MM/dd/yyyy", secret, after=12))
        .when(kind == "social", new_number(value, secret, F.lit(0)))
        .when(kind == "card", new_card(value, secret))
        .when(kind == "phone", new_number(value, secret, F.greatest(F.length(F.regexp_replace(value, "[^0-9]", "")) - 10, F.lit(0))))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """Per row of ``docs``, all columns with personal data in ``text`` replaced, and ``replaced``: the
    kinds of what was, in order (``found`` kinds repeat). Null texts stay null and have no kinds.

    Digits that fail their kind's check, such as card numbers with a wrong check digit, stay.
    """
    value = F.col(text)
    found = F.when(value.rlike("[0-9@]"), F.regexp_extract_all(value, F.lit(ANY), F.lit(0)))
    judged = F.transform(found, lambda v: F.struct(v.alias("old"), kind_of(v).alias("kind")))
    renewed = F.transform(judged, lambda j: F.struct(j["kind"].alias("kind"), pseudonym(j["old"], j["kind"], secret).alias("new")))
    rows = docs.withColumn("replaced", renewed)
    between = F.split(value, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, "replaced", lambda a, b: F.array(a, F.coalesce(b["new"], F.lit(""))))), "")
    rows = rows.withColumn(text, F.when(F.size("replaced") > 0, joined).otherwise(value))
    kinds = F.filter(F.transform("replaced", lambda r: r["kind"]), lambda k: k.isNotNull())
    return rows.withColumn("replaced", F.coalesce(kinds, F.array().cast("array<string>")))
