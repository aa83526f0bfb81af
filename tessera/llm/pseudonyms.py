"""Pseudonyms for personal data that keep its format, by a keyed permutation.

Card numbers, phone numbers, mail and network addresses and dates are replaced by others of the same
form. A Feistel network makes the mapping one-to-one, so equal values stay linked across documents
and different ones stay apart, and nobody without the key can go back. All of it is column
expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phone numbers with a country, and national ones: with an area in brackets, in groups of 3, 3 and 4 digits, or with a leading 0.
PHONES = [
    r"(?<![\w+])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])",
    r"(?<![\w+.-])(?:[18][ .-]?)?\([0-9]{2,5}\)[ .-]?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}(?![\w]|[.-][0-9])",
    r"(?<![\w+.-])(?:1[ .-])?[2-9][0-9]{2}[ .-][2-9][0-9]{2}[ .-][0-9]{4}(?![\w]|[ .-][0-9])",
    r"(?<![\w+.-])0[1-9][0-9]{1,3}[ /-][0-9]{3,4}[ -]?[0-9]{3,4}(?![\w]|[ .-][0-9])",
    r"(?<![\w+.-])0[1-9](?:[ .-][0-9]{2}){4}(?![\w]|[ .-][0-9])",
    r"(?<![\w+.-])020[ -][0-9]{4}[ -][0-9]{4}(?![\w]|[ .-][0-9])",
]
# What stays of a phone number's digits: the country, or the digit dialled before an area.
DIALLED_FIRST = (r"^(\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})|0|[18](?=[0-9]{10}$)|)")

# Kinds of personal data, in the order in which they are tried at each place of a text. Borders are
# looked for on both sides, so that parts of longer numbers and names don't count.
KINDS = {
    "mail": r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "phone": "|".join(PHONES),
    "date": r"(?<![\w.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w-])",
    "address": r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![\w]|\.[0-9])",
    "card": r"(?<![\w.-])[0-9](?:[ -]?[0-9]){12,18}(?![\w]|[.-][0-9])",
}
ANY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
ROUNDS = 8
# Dates from 1904 to 2099: 71,589 days, a product of two numbers of like size.
FIRST_DAY, DAYS = "1904-01-01", (147, 487)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _network(left: Column, right: Column, key: str, change) -> Column:
    """Change each half by a keyed digest of the other, in turn, ROUNDS times.

    ``change(half, digest, is_left)`` must be reversible for a given digest, for instance an addition within a range.
    """
    def one_round(halves: Column, i: Column) -> Column:
        def digest(half: Column) -> Column:
            return F.sha2(F.concat_ws(":", F.lit(key), i.cast("string"), F.to_json(F.struct(half))), 256)
        return F.when(i % 2 == 0, F.struct(change(halves.left, digest(halves.right), True).alias("left"), halves.right.alias("right"))
                      ).otherwise(F.struct(halves.left.alias("left"), change(halves.right, digest(halves.left), False).alias("right")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("left"), right.alias("right")), one_round)


def _number(digest: Column, place: Column | int = 0, width: int = 4) -> Column:
    """A number made of ``width`` hexadecimal digits of a digest."""
    return F.conv(F.substring(digest, place * width % 64 + 1, F.lit(width)), 16, 10).cast("long")


def _permuted_number(value: Column, ranges: tuple[int, int], key: str) -> Column:
    """Permute the numbers below the product of two ranges."""
    def change(half: Column, digest: Column, is_left: bool) -> Column:
        return (half + _number(digest, F.lit(0), 12)) % ranges[0 if is_left else 1]

    halves = _network(F.floor(value / ranges[1]), value % ranges[1], key, change)
    return _let(halves, lambda h: h.left * ranges[1] + h.right)


def _permuted_text(value: Column, key: str) -> Column:
    """Permute digits among digits and Latin letters among letters of the same case; the rest stays."""
    def change(half: Column, digest: Column, _: bool) -> Column:
        def moved(code: Column, i: Column) -> Column:
            by = _number(digest, i)
            return (F.when(code.between(48, 57), (code - 48 + by) % 10 + 48).when(code.between(65, 90), (code - 65 + by) % 26 + 65)
                    .when(code.between(97, 122), (code - 97 + by) % 26 + 97).otherwise(code))
        return F.transform(half, moved)

    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c).cast("long"))
    halves = _let(codes, lambda c: _network(F.slice(c, 1, F.ceil(F.size(c) / 2).cast("int")),
                                            F.slice(c, F.ceil(F.size(c) / 2).cast("int") + 1, F.size(c)), key, change))
    return _let(halves, lambda h: F.array_join(F.transform(F.concat(h.left, h.right), lambda code: F.char(code)), ""))


def _luhn(digits: Column) -> Column:
    """The check sum of a card number's digits; a valid one gives 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: _let(
        c.cast("int") * (1 + i % 2), lambda n: F.when(n > 9, n - 9).otherwise(n)))
    return F.aggregate(each, F.lit(0), lambda total, n: total + n) % 10


def _in_layout(digits: Column, layout: Column) -> Column:
    """Put digits in the places of the digits of ``layout``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("n"))
    return F.aggregate(F.split(layout, ""), start, lambda done, c: F.when(
        c.rlike("[0-9]"), F.struct(F.concat(done.text, F.substring(digits, done.n + 1, F.lit(1))).alias("text"), (done.n + 1).alias("n"))
    ).otherwise(F.struct(F.concat(done.text, c).alias("text"), done.n.alias("n"))), lambda done: done.text)


def _card(value: Column, key: str) -> Column:
    """Another valid number in the same layout; a number with a wrong check digit is no card and stays."""
    def renumbered(digits: Column) -> Column:
        body = _permuted_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
        new = _let(body, lambda b: F.concat(b, ((10 - _luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))
        return F.when(_luhn(digits) == 0, _in_layout(new, value)).otherwise(value)

    return _let(F.regexp_replace(value, "[^0-9]", ""), renumbered)


def _address(value: Column, key: str) -> Column:
    """Another network address; more than 255 in a part makes it none, and it stays."""
    def renumbered(parts: Column) -> Column:
        number = F.aggregate(parts, F.lit(0).cast("long"), lambda total, part: total * 256 + part)
        new = _let(_permuted_number(number, (65536, 65536), key), lambda n: F.concat_ws(
            ".", *[F.shiftright(n, bits).bitwiseAND(F.lit(255)).cast("string") for bits in (24, 16, 8, 0)]))
        return F.when(F.array_max(parts) <= 255, new).otherwise(value)

    return _let(F.transform(F.split(value, r"\."), lambda part: part.cast("long")), renumbered)


def _phone(value: Column, key: str) -> Column:
    """Another number in the same layout; however it is written, one number has one pseudonym."""
    def renumbered(digits: Column) -> Column:
        return _let(F.regexp_extract(digits, DIALLED_FIRST, 1), lambda first: _in_layout(F.concat(
            F.regexp_replace(first, r"\+", ""), _permuted_text(F.substring(digits, F.length(first) + 1, F.length(digits)), key)), value))

    return _let(F.regexp_replace(value, "[^0-9+]", ""), renumbered)


def _date(value: Column, key: str) -> Column:
    """Another date, written alike; a day that the calendar lacks, or outside 1904 to 2099, stays.

    With slashes the day comes first, or the month where only that gives a date. Pseudonyms of the
    latter can be read in that way only too, so that different dates stay apart.
    """
    first = F.to_date(F.lit(FIRST_DAY))

    def moved(day: Column) -> Column:
        return _permuted_number(day, DAYS, key)

    def moved_among_late_days(day: Column) -> Column:
        # Three in five dates have a day after the 12th, so 64 steps reach one.
        return F.aggregate(F.sequence(F.lit(1), F.lit(63)), moved(day), lambda at, _: F.when(
            F.dayofmonth(F.date_add(first, at.cast("int"))) > 12, at).otherwise(moved(at)))

    def written(pattern: str, otherwise: Column, moved=moved) -> Column:
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(pattern))), first)
        return _let(day, lambda day: F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(
            F.date_add(first, moved(day.cast("long")).cast("int")), pattern)).otherwise(otherwise))

    return written("yyyy-MM-dd", written("dd/MM/yyyy", written("dd.MM.yyyy", written(
        "MM/dd/yyyy", value, moved_among_late_days))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ANY."""
    return (F.when(F.contains(value, F.lit("@")), _permuted_text(value, key))
            .when(value.rlike(f"^(?:{KINDS['phone']})$"), _phone(value, key))
            .when(value.rlike(f"^{KINDS['date']}$"), _date(value, key))
            .when(value.rlike(f"^{KINDS['address']}$"), _address(value, key))
            .otherwise(_card(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every piece of personal data replaced; null stays null."""
    def replaced(found: Column) -> Column:
        joined = F.transform(F.split(text, ANY, -1), lambda piece, i: F.concat(
            piece, F.coalesce(pseudonym(F.get(found, i), key), F.lit(""))))
        return F.when(F.size(found) > 0, F.array_join(joined, "")).otherwise(text)

    return F.when(text.rlike("[0-9@]"), _let(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replaced)).otherwise(text)


def without_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; every row is treated by itself, and other columns stay.

    ``key`` is the secret that the mapping depends on. Use the same one for all tables in which
    values should stay linked.
    """
    return docs.withColumn("text", pseudonymised(F.col("text"), key))


def pseudonymous_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for personal data; without a ``key``, under a random one that nobody keeps."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return without_personal_data(docs.select("doc_id", "text"), key or secrets.token_hex(32))
