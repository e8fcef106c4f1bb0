"""Replace personal data by pseudonyms of the same format.

E-mail addresses, phone and card numbers, network addresses, social security numbers and dates are
found by pattern and checked (check digit, calendar, ranges).  A keyed Feistel network then permutes
each value among the valid values of its format.  Equal values get equal pseudonyms in all documents, so
they stay linked, and whoever has the key can undo it.

All steps are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"
_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)"
_DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])"
#: Country codes that are given out.
_COUNTRY = (r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
            r"|(?:2[1-689]|3[578]|42|5[09]|6[789]|8[0578]|9[679])\d)")
#: North American numbers with separators and without, then numbers of 8 to 15 digits with a country code.
_PHONE = "|".join((
    r"(?<!\d)(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?!\d)",
    r"(?<![\d.,-])(?:\+?1[ .-]?)?[2-9][0-8]\d[2-9]\d{6}(?![.,-]?\d)",
    rf"(?<![\w+])\+(?={_COUNTRY})\d(?:[ ./-]?\(?\d\)?){{7,14}}(?!\d)"))
_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
#: Digits in one piece, or in the groups that cards show, with the same separator between all of them.
_CARD = r"(?<!\d)(?:\d{13,19}|" + "|".join(
    rf"\d{{4}}(?:{mark}\d{{4}}){{3}}(?:{mark}\d{{3}})?|\d{{4}}{mark}\d{{6}}{mark}\d{{4,5}}" for mark in " -") + r")(?!\d)"
PATTERN = "|".join((_EMAIL, _ADDRESS, _DATE, _SECURITY, _PHONE, _CARD))
#: Days from 1900 on among which dates are permuted.
_FIRST_DAY, _DAYS = "1900-01-01", (250, 292)
_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _digest(key: str, turn: Column, *parts: Column) -> Column:
    """128 hexadecimal digits that depend on the key, the round and the values."""
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), *(part.cast("string") for part in parts)), 512)


def permute_number(value: Column, low: int, high: int, key: str) -> Column:
    """Keyed permutation of the whole numbers from 0 to ``low * high - 1``."""
    def turn(halves: Column, number: Column) -> Column:
        left, right = halves["left"], halves["right"]
        keyed = lambda half: F.conv(F.substring(_digest(key, number, half), 1, 15), 16, 10).cast("long")
        return F.when(number % 2 == 0, F.struct(((left + keyed(right)) % high).alias("left"), right.alias("right"))
                      ).otherwise(F.struct(left.alias("left"), ((right + keyed(left)) % low).alias("right")))

    start = F.struct(F.floor(value / low).cast("long").alias("left"), (value % low).cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda halves: halves["left"] * low + halves["right"])


def _shifted(text: Column, digest: Column) -> Column:
    """Each ASCII digit or letter moved within its kind by two digits of the digest."""
    def move(digest: Column, place: Column) -> Column:
        char = F.substring(text, place, F.lit(1))
        by = F.conv(F.substring(digest, (place * 2 - 1) % 128, F.lit(2)), 16, 10).cast("int")
        moved = lambda first, count: F.chr(F.lit(ord(first)) + (F.ascii(char) - ord(first) + by) % count)
        return (F.when(char.between("0", "9"), moved("0", 10)).when(char.between("a", "z"), moved("a", 26))
                .when(char.between("A", "Z"), moved("A", 26)).otherwise(char))

    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return _let(digest, lambda known: F.array_join(F.transform(places, lambda place: move(known, place)), ""))


def permute_text(text: Column, key: str) -> Column:
    """Keyed permutation of texts that keeps the kind of each character and all punctuation."""
    def turn(halves: Column, number: Column) -> Column:
        left, right = halves["left"], halves["right"]
        return F.when(number % 2 == 0, F.struct(_shifted(left, _digest(key, number, right)).alias("left"), right.alias("right"))
                      ).otherwise(F.struct(left.alias("left"), _shifted(right, _digest(key, number, left)).alias("right")))

    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substring(text, F.lit(1), half).alias("left"), F.substring(text, half + 1, F.length(text)).alias("right"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda halves: F.concat(halves["left"], halves["right"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _refilled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced in order."""
    def fill(digits: Column, place: Column) -> Column:
        char = F.substring(template, place, F.lit(1))
        rank = F.length(_digits(F.substring(template, F.lit(1), place)))
        return F.when(char.between("0", "9"), F.substring(digits, rank, F.lit(1))).otherwise(char)

    places = F.sequence(F.lit(1), F.length(template))
    return _let(digits, lambda known: F.array_join(F.transform(places, lambda place: fill(known, place)), ""))


def check_digit(body: Column) -> Column:
    """The Luhn digit that completes a card number."""
    def add(body: Column, total: Column, place: Column) -> Column:
        digit = F.substring(body, F.length(body) - place + 1, F.lit(1)).cast("int")
        twice = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    total = _let(body, lambda known: F.aggregate(
        F.sequence(F.lit(1), F.length(known)), F.lit(0), lambda total, place: add(known, total, place)))
    return ((10 - total % 10) % 10).cast("string")


def _card(hit: Column, key: str) -> Column:
    """The new card number; three digits after four groups of four may be a security code, which stays."""
    return F.coalesce(_card_number(hit, key), F.when(hit.rlike(r"^(?:\d{4}[ -]){4}\d{3}$"), F.concat(
        _card_number(F.substring(hit, 1, 19), key), F.substring(hit, 20, 4))))


def _card_number(hit: Column, key: str) -> Column:
    """Keeps the first digit, which tells the kind of card; null if the check digit is wrong."""
    digits = _digits(hit)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    rest = F.substring(digits, F.lit(2), F.length(digits) - 2)
    new = _let(F.concat(F.substring(digits, 1, 1), permute_text(rest, key + "card")),
               lambda body: F.concat(body, check_digit(body)))
    return F.when(F.substring(digits, -1, 1) == check_digit(body), _refilled(hit, new))


def _address(hit: Column, key: str) -> Column:
    """Keeps the first of four bytes; null if one is above 255."""
    parts = F.transform(F.split(hit, r"\."), lambda part: part.cast("int"))
    number = parts[1] * 65536 + parts[2] * 256 + parts[3]
    new = _let(permute_number(number, 4096, 4096, key + "address"), lambda new: F.concat_ws(".", *(
        octet.cast("string") for octet in (parts[0], F.floor(new / 65536), F.floor(new / 256) % 256, new % 256))))
    return F.when(~F.exists(parts, lambda part: part > 255), new)


def _phone(hit: Column, key: str) -> Column:
    """Permutes the last six digits; country and area code stay, so that the number stays valid."""
    digits = _digits(hit)
    kept = F.length(digits) - 6
    return _refilled(hit, F.concat(F.substring(digits, F.lit(1), kept),
                                   permute_text(F.substring(digits, kept + 1, F.lit(6)), key + "phone")))


def _security(hit: Column, key: str) -> Column:
    """Keeps the area; null for areas, groups and serials that are never given out."""
    area, group, serial = (F.split(hit, "-")[place].cast("int") for place in range(3))
    new = _let(permute_number((group - 1) * 9999 + serial - 1, 9999, 99, key + "security"), lambda new: F.format_string(
        "%03d-%02d-%04d", area, F.floor(new / 9999) + 1, new % 9999 + 1))
    valid = ~area.isin(0, 666) & (area < 900) & (group > 0) & (serial > 0)
    return F.when(valid, new)


def _date(hit: Column, key: str) -> Column:
    """Any day from 1900 to 2099 in the same notation; null for what the calendar lacks."""
    low, high = _DAYS
    tries = []
    for notation in _DATE_FORMATS:
        day = F.datediff(F.try_to_timestamp(hit, F.lit(notation)).cast("date"), F.lit(_FIRST_DAY).cast("date"))
        new = F.date_add(F.lit(_FIRST_DAY).cast("date"), permute_number(day, low, high, key + "date").cast("int"))
        tries.append(F.when(day.between(0, low * high - 1), F.date_format(new, notation)))
    return F.coalesce(*tries)


def _email(hit: Column, key: str) -> Column:
    """Permutes the name; the domain stays."""
    name = F.substring_index(hit, "@", 1)
    return F.concat(permute_text(name, key + "email"), F.substring(hit, F.length(name) + 1, F.length(hit)))


def pseudonym(hit: Column, key: str) -> Column:
    """The pseudonym of a value that the pattern found; null if the value is not valid."""
    return (F.when(hit.contains("@"), _email(hit, key))
            .when(hit.rlike(f"^(?:{_ADDRESS})$"), _address(hit, key))
            .when(hit.rlike(f"^(?:{_DATE})$"), _date(hit, key))
            .when(hit.rlike(f"^(?:{_SECURITY})$"), _security(hit, key))
            .when(hit.rlike(f"^(?:{_PHONE})$"), _phone(hit, key))
            .otherwise(_card(hit, key)))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns and all rows stay.

    Values that match a pattern but are not valid stay as they are, as do null and empty texts.
    """
    # Most texts have neither digits nor addresses and pass without a search.
    found = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    gaps = F.split("text", PATTERN, -1)
    changed = F.array_join(F.zip_with(gaps, found, lambda gap, hit: F.concat(
        gap, F.coalesce(pseudonym(hit, key), hit, F.lit("")))), "")
    return docs.withColumn("text", F.when(F.size(found) > 0, changed).otherwise(F.col("text")))
