"""Format-preserving pseudonyms for personal data, in SQL expressions only.

Card numbers, phone numbers, IPv4 addresses, e-mail names and dates are found, validated
and replaced by another valid value of the same format.  The new value comes from a keyed
Feistel permutation of all values of that format: equal values get equal pseudonyms in all
documents, different ones different pseudonyms, and only the key leads back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8
EMAIL = r"(?<![\p{L}\w.+-])[\p{L}\w][\p{L}\w.+-]*+@[\p{L}\d-]++(?:\.[\p{L}\d-]++)++"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?![\w]|\.\d)"
PHONE = r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w]|[.-]\d)"
# Numbers of other countries are grouped in many ways, so only the plus sign tells them.
ABROAD = r"(?<![\w.+])\+(?:\d[ .()-]{0,2}){7,14}\d(?![\w]|[.-]\d)"
# A time of day may follow a date after a T.
DATE = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?!(?!T\d)\w|[./-]\d)"
# Groups of four run on through a year or another card that follows; the Luhn sum tells which are cards.
FOURS = r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{3}(?![\w@+]|[.-]\w|[ ]\d{3}[ .-]\d{4})|(?:[ -]\d{4})*)"
# A card number stands unbroken or in the groups that issuers print.
CARD = (r"(?<![\w.+-])(?:" + FOURS + r"|\d{4}[ -](?:\d{6}[ -]\d{4,5}|\d{5}[ -]\d{6}|\d{4}[ -]\d{5})|\d{6}[ -]\d{13}|\d{13,19})"
        r"(?![\w]|[.-]\d)")
# Dates and phone numbers come first: their digits could begin a card number.
PERSONAL = "|".join((EMAIL, ADDRESS, DATE, PHONE, ABROAD, CARD))
# Dates are permuted among these 73,000 days, from 1900-01-01 on.
FIRST_DAY, DAYS = "1900-01-01", (250, 292)


def _feistel(left: Column, right: Column, lefts: Column, rights: Column, tag: str, key: str) -> Column:
    """Permutes pairs of numbers below ``lefts`` and ``rights``; a struct of both."""
    def noise(x: Column, turn: Column, below: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(tag), lefts, rights, turn, x), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), below)

    def turned(pair: Column, turn: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.struct(F.when(turn % 2 == 0, F.pmod(a + noise(b, turn, lefts), lefts)).otherwise(a).alias("a"),
                        F.when(turn % 2 == 1, F.pmod(b + noise(a, turn, rights), rights)).otherwise(b).alias("b"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned)


def _permuted(symbols: Column, base: int, tag: str, key: str) -> Column:
    """Another string as long as ``symbols``, which are digits of ``base``; at most 22 of them."""
    size = F.length(symbols)
    cut = F.floor(size / 2).cast("int")
    number = lambda part: F.coalesce(F.conv(part, base, 10), F.lit("0")).cast("long")
    below = lambda digits: F.round(F.pow(F.lit(float(base)), digits)).cast("long") if base == 10 else \
        F.aggregate(F.sequence(F.lit(0), digits), F.lit(1).cast("long"),
                    lambda total, i: F.when(i > 0, total * F.lit(base)).otherwise(total))
    pair = _feistel(number(F.substring(symbols, F.lit(1), cut)), number(F.substring(symbols, cut + 1, size)),
                    below(cut), below(size - cut), tag, key)
    text = lambda n, digits: F.lpad(F.lower(F.conv(n.cast("string"), 10, base)), digits, "0")
    whole = F.transform(F.array(pair), lambda p: F.when(cut > 0, F.concat(text(p["a"], cut), text(p["b"], size - cut)))
                        .otherwise(text(p["b"], size)))
    return whole[0]


def _refilled(value: Column, symbols: Column, other: str) -> Column:
    """``value`` with its symbols replaced in order; what ``other`` matches stays in place."""
    at = F.sequence(F.lit(1), F.length(value))
    filled = F.transform(at, lambda i: F.when(F.substring(value, i, F.lit(1)).rlike(other), F.substring(value, i, F.lit(1)))
                         .otherwise(F.substring(symbols, F.length(F.regexp_replace(F.substring(value, F.lit(1), i), other, "")),
                                                F.lit(1))))
    return F.array_join(filled, "")


def _luhn(digits: Column) -> Column:
    """The Luhn sum; a card number's is a multiple of 10."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        double = (F.length(digits) - i) % 2 == 1
        return total + F.when(double, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _cards_among_fours(value: Column) -> Column:
    """Where card numbers begin in a row of groups of four, counted in groups; empty for other values."""
    def valid(groups: Column) -> Column:
        first = F.sequence(F.lit(0), F.floor((F.length(value) + 1) / 5).cast("int") - 4)
        return F.filter(first, lambda i: F.exists(F.array(F.array_join(F.slice(groups, i + 1, 4), "")), lambda four: _luhn(four) % 10 == 0))

    groups = F.filter(F.array(value), lambda v: v.rlike("^" + FOURS + "$"))
    begins = F.flatten(F.transform(F.transform(groups, lambda v: F.split(v, "[ -]")), valid))
    # Cards do not overlap: the next one begins four groups later at the earliest.
    return F.aggregate(begins, F.array().cast("array<int>"), lambda found, i: F.when(
        F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(-4)) + 4 <= i, F.concat(found, F.array(i))).otherwise(found))


def _cards(value: Column, key: str) -> Column:
    """Replaces the card numbers of a match of ``CARD``; other numbers beside them stay."""
    places = F.transform(_cards_among_fours(value), lambda i: F.struct((i * 5).alias("begin"), (i * 5 + 19).alias("end")))
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.length(value).alias("end")))

    def joined(at: Column) -> Column:
        cards = F.transform(F.transform(at, lambda p: F.substring(value, p["begin"] + 1, p["end"] - p["begin"])), lambda n: _card(n, key))
        ends = F.concat(F.array(F.lit(0)), at["end"])
        begins = F.concat(at["begin"], F.array(F.length(value)))
        between = F.zip_with(ends, begins, lambda end, begin: F.substring(value, end + 1, begin - end))
        return F.array_join(F.zip_with(between, cards, lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")

    return F.transform(F.transform(F.array(places), lambda some: F.when(F.size(some) > 0, some).otherwise(whole)), joined)[0]


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")

    def renewed(body: Column) -> Column:
        return F.concat(body, F.pmod(10 - _luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))

    body = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), 10, "card", key)
    number = F.transform(F.array(body), renewed)[0]
    return F.when((F.length(digits) <= 19) & (_luhn(digits) % 10 == 0), _refilled(value, number, "[^0-9]")).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the other ten digits change."""
    tail = F.regexp_extract(value, r"(\(?\d{3}\)?[ .-]?\d{3}[ .-]\d{4})$", 1)
    digits = F.regexp_replace(tail, "[^0-9]", "")
    return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(tail)),
                    _refilled(tail, _permuted(digits, 10, "phone", key), "[^0-9]"))


def _phone_abroad(value: Column, key: str) -> Column:
    """The plus sign and the first digits stay: one after +1 and +7, two for other countries."""
    kept = F.regexp_extract(value, r"^(\+(?:[17]|\d[ .()-]*\d))", 1)
    tail = F.substring(value, F.length(kept) + 1, F.length(value))
    return F.concat(kept, _refilled(tail, _permuted(F.regexp_replace(tail, "[^0-9]", ""), 10, "phone", key), "[^0-9]"))


def _address(value: Column, key: str) -> Column:
    octet = lambda i: F.split(value, r"\.")[i].cast("long")
    side = F.lit(65536).cast("long")
    pair = _feistel(octet(0) * 256 + octet(1), octet(2) * 256 + octet(3), side, side, "address", key)
    return F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256))[0]


def _date(value: Column, key: str) -> Column:
    """A real date of these years becomes another one; the order of its parts is kept.

    Dates with slashes or full stops are read day first, and month first where that is no date.
    """
    iso = value.rlike("^[0-9]{4}-")
    pieces = F.split(value, "[./-]")
    month_first = ~iso & (pieces[1].cast("int") > 12)
    text = F.when(iso, value).when(month_first, F.concat_ws("-", pieces[2], pieces[0], pieces[1])).otherwise(
        F.concat_ws("-", pieces[2], pieces[1], pieces[0]))
    day = F.datediff(F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    many, few = (F.lit(n).cast("long") for n in DAYS)
    pair = _feistel(F.floor(day / few), F.pmod(day, few), many, few, "date", key)
    new = F.transform(F.array(pair), lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * few + p["b"]).cast("int")))[0]
    mark = F.regexp_extract(value, "([./])", 1)
    first, second = (F.when(month_first, F.date_format(new, a)).otherwise(F.date_format(new, b)) for a, b in (("MM", "dd"), ("dd", "MM")))
    shown = F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(F.concat(first, mark, second, mark, F.date_format(new, "yyyy")))
    return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), shown).otherwise(value)


def _email(value: Column, key: str) -> Column:
    """The name's letters and digits change, the domain and the name's marks stay."""
    name = F.lower(F.substring_index(value, "@", 1))
    symbols = F.regexp_replace(name, "[^a-z0-9]", "")
    # Names over 22 symbols get a keyed digest of the same length.
    digest = F.substring(F.repeat(F.sha2(F.concat(F.lit(key), symbols), 256), F.ceil(F.length(symbols) / 64).cast("int")),
                         F.lit(1), F.length(symbols))
    new = F.when(F.length(symbols) <= 22, _permuted(symbols, 36, "email", key)).otherwise(digest)
    return F.concat(_refilled(name, new, "[^a-z0-9]"), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``; values that are not valid stay."""
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike("^" + ADDRESS + "$"), _address(value, key))
            .when(value.rlike("^" + DATE + "$"), _date(value, key))
            .when(value.rlike("^" + PHONE + "$"), _phone(value, key))
            .when(value.startswith("+"), _phone_abroad(value, key))
            .otherwise(_cards(value, key)))


def pseudonymised(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replaces personal data in every whole text: doc_id, text, n_replaced.

    Not covered: dates with the month's name or outside 1900 to 2099, phone numbers of ten digits
    in a row without a plus sign, bank account and social security numbers, IPv6 addresses.
    Letters outside a to z stay in e-mail names.

    Texts without personal data are unchanged, nulls stay null.  One row per input row;
    other columns are ignored.
    """
    text = F.col("text")
    found = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
             .withColumn("values", F.when(text.rlike(r"[0-9]\.?[0-9]|@"), F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)))))
    some = F.size("values") > 0
    renamed = found.withColumn("pseudonyms", F.when(some, F.transform("values", lambda v: pseudonym(v, key))))
    between = F.split("text", PERSONAL, -1)
    pieces = F.zip_with(between, "pseudonyms", lambda kept, new: F.concat(kept, F.coalesce(new, F.lit(""))))
    changed = F.zip_with("values", "pseudonyms", lambda old, new: F.when(
        old != new, F.greatest(F.lit(1), F.size(_cards_among_fours(old)))).otherwise(0))
    return renamed.select("doc_id", F.when(some, F.array_join(pieces, "")).otherwise(text).alias("text"),
                          F.when(some, F.aggregate(changed, F.lit(0), lambda total, n: total + n)).otherwise(0).alias("n_replaced"))
