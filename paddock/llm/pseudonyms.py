r"""Replaces personal data by pseudonyms of the same format.

A value is cut in two halves that change each other in turn, a Feistel network with a keyed hash as
its round function. So within one format the pseudonyms are a permutation: equal values get equal
pseudonyms in every document, and different values never the same one. Separators and capitals take no
part in it and are put back afterwards, so a number has one pseudonym however it is written. Card numbers
keep a right check digit, dates stay dates and addresses stay addresses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: How often a day of the first or last years is moved at most. One move in seven, or more, ends inside them.
DATE_MOVES = 300

EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
DATE = r"\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
#: Card numbers as they are usually grouped: in fours, the last group possibly shorter; 4-6-5 or 4-6-4; not at all.
FOURS = r"\d{4}(?:[ -]\d{4}){3}"
SHORTER_END = r"\d{4}(?:[ -]\d{4}){2,3}[ -]\d{1,3}"
OTHER_CARDS = r"\d{4}[ -]\d{6}[ -]\d{4,5}|\d{13,19}"
#: A further group of four that doesn't begin a date, and a shorter one that doesn't begin another number.
_NEXT, _LAST = r"(?:[ -]\d{4}(?!\d|-\d\d-\d\d(?!\d)))", r"(?:[ -]\d{1,3}(?![ .-]?\d))"
#: A card by itself or, where groups alone don't tell where it begins and ends, with its neighbours.
CARD = (rf"(?:\d{{4}}{_NEXT}{{3}}(?=(?:{_NEXT}{{4}})*+(?!{_NEXT}|{_LAST}))|\d{{4}}{_NEXT}{{3,}}+{_LAST}?"
        rf"|\d{{4}}{_NEXT}{{2}}{_LAST}|{OTHER_CARDS})(?!\d)")
PHONE = rf"\+\d{{1,3}}[ .-]?\(?\d{{2,4}}\)?(?:(?! {CARD})[ .-]?\d{{2,4}}){{2,4}}"
#: Numbers without a country code, in groupings that dates, amounts and addresses don't have.
LOCAL_PHONE = (r"(?:1[ .-]?)?(?:\(\d{3}\)[ .-]?\d{3}[ .-]?|\d{3}[ .-]\d{3}[ .-])\d{4}|\(0\d{1,4}\)[ -]?\d{3,4}[ -]?\d{3,4}"
               r"|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,4}|0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})")
SECRET = r"[0-9a-fA-F]{32,64}"
#: All formats; the one that begins first wins, then the one listed first.
ANY = rf"(?<![A-Za-z0-9._%+-]){EMAIL}|(?<![\d.]){ADDRESS}(?!\d|\.\d)|(?<![\d-]){DATE}(?![\d-])|{PHONE}(?!\d)|(?<![\d.+-]){CARD}|(?<![0-9A-Za-z])(?<!\d[.-])(?!\d{{1,3}} {CARD})(?:{LOCAL_PHONE})(?![.-]?\d)|(?<![0-9A-Za-z]){SECRET}(?![0-9A-Za-z])"


def _network(value: Column, key: str, letters: Column) -> Column:
    """``value`` with each digit, small and capital letter moved among its kind; other characters stay."""
    half = F.floor(F.char_length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("l"), F.substring(value, half + 1, F.char_length(value)).alias("r"))

    def turn(pair: Column, i: Column) -> Column:
        stream = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), pair["r"]), 512)

        def moved(char: Column, j: Column) -> Column:
            step = F.conv(F.substring(stream, 2 * (j % 64) + 1, F.lit(2)), 16, 10).cast("int")
            within = lambda first, n: F.char(F.lit(ord(first)) + (F.ascii(char) - ord(first) + step) % n)
            return (F.when(char.between("0", "9"), within("0", F.lit(10))).when(char.between("a", "z"), within("a", letters))
                    .when(char.between("A", "Z"), within("A", letters)).otherwise(char))

        return F.struct(pair["r"].alias("l"), F.array_join(F.transform(F.split(pair["l"], ""), moved), "").alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda pair: F.concat(pair["l"], pair["r"]))


def _numbers(high: Column, low: Column, key: str, bits: int) -> Column:
    """The same for a number in two halves of ``bits`` bits; gives (l, r)."""
    def turn(pair: Column, i: Column) -> Column:
        hashed = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), pair["r"].cast("string")), 256), 1, bits // 4), 16, 10)
        return F.struct(pair["r"].alias("l"), pair["l"].bitwiseXOR(hashed.cast("int")).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(high.cast("int").alias("l"), low.cast("int").alias("r")), turn)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Digits from the right, every second one doubled, from the one at ``doubled`` (0 or 1)."""
    def add(total: Column, pair: Column) -> Column:
        digit = pair["digit"].cast("int")
        return total + F.when(pair["at"] % 2 == doubled, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    placed = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct(d.alias("digit"), i.alias("at")))
    return F.aggregate(placed, F.lit(0), add)


def _with_capitals(value: Column, new: Column) -> Column:
    """``new``, of the same length as ``value``, with capitals where ``value`` has them."""
    letter = lambda text, i: F.substring(text, i + 1, F.lit(1))
    return F.transform(F.array(new), lambda n: F.array_join(F.transform(
        F.split(value, ""), lambda c, i: F.when(c.between("A", "Z"), F.upper(letter(n, i))).otherwise(letter(n, i))), ""))[0]


def _with_separators(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits`` in turn."""
    def add(done: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(digit, F.substring(done["left"], 1, 1)).otherwise(char)).alias("text"),
                        F.when(digit, F.substring(done["left"], F.lit(2), F.char_length(done["left"]))).otherwise(done["left"]).alias("left"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), digits.alias("left")), add, lambda done: done["text"])


def _moved_day(day: Column, key: str) -> Column:
    """Another day, counted from 1900, of the same 65,536; those outside the years 0 to 9999 are moved on until they are inside."""
    def once(d: Column) -> Column:
        block = F.floor(d / 65536).cast("int") * 65536
        return F.transform(F.array(_numbers(F.floor((d - block) / 256), F.pmod(d, F.lit(256)), key, 8)), lambda p: block + p["l"] * 256 + p["r"])[0]

    inside = lambda d: F.year(_date(d)).between(0, 9999)
    return F.transform(F.array(once(day)), lambda first: F.when(inside(first), first).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.lit(DATE_MOVES)), first, lambda d, _: F.when(inside(d), d).otherwise(once(d)))))[0]


def _date(day: Column) -> Column:
    return F.date_add(F.lit("1900-01-01").cast("date"), day)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value in any of the formats. Numbers and dates that aren't valid stay as they are."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    alphabet = F.lit(26)
    host = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    name = F.substring(value, F.lit(1), F.char_length(value) - F.char_length(host))
    email = F.concat(_with_capitals(name, _network(F.lower(name), key, alphabet)), host)

    octets = F.split(value, r"\.")
    part = lambda i: F.get(octets, F.lit(i)).cast("int")
    address = F.transform(F.array(_numbers(part(0) * 256 + part(1), part(2) * 256 + part(3), key, 16)),
                          lambda p: F.concat_ws(".", *(x.cast("string") for h in "lr" for x in (F.floor(p[h] / 256), p[h] % 256))))[0]

    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit("1900-01-01").cast("date"))
    date = _date(_moved_day(day, key)).cast("string")

    plain = lambda c: F.regexp_replace(c, "[^0-9]", "")

    def card(number: Column) -> Column:
        body = _network(F.substring(plain(number), F.lit(1), F.char_length(plain(number)) - 1), key, alphabet)
        checked = F.transform(F.array(body), lambda b: F.concat(b, ((10 - _luhn_sum(b, 0) % 10) % 10).cast("string")))[0]
        return _with_separators(number, checked)

    # Every group may begin a card; the check digit tells which one does.
    numbers = F.concat(*(F.regexp_extract_all(value, F.lit(rf"(?<!\d)(?=({p})(?!\d))"), F.lit(1)) for p in (FOURS, SHORTER_END, OTHER_CARDS)))
    cards = F.aggregate(F.filter(numbers, lambda c: _luhn_sum(plain(c), 1) % 10 == 0), value, lambda text, c: F.replace(text, c, card(c)))
    # The first digit stays: it begins the country or area code.
    phone = _with_separators(value, F.concat(F.substring(plain(value), 1, 1), _network(F.substring(plain(value), F.lit(2), F.char_length(value)), key, alphabet)))
    return (F.when(whole(EMAIL), email).when(whole(ADDRESS), address).when(whole(DATE), F.coalesce(date, value))
            .when(value.startswith("+") | whole(LOCAL_PHONE), phone)
            .when(whole(CARD), cards)
            .otherwise(_with_capitals(value, _network(F.lower(value), key, F.lit(6)))))


def pseudonymised(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced, and ``n_replaced``, the values replaced.

    Null texts stay null. A column n_replaced of the input is replaced.
    """
    found = documents.select(F.struct("*").alias("row"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("found"))
    named = found.withColumn("names", F.when(F.size("found") > 0, F.transform("found", lambda v: pseudonym(v, key))))
    between = F.split(F.col("row.text"), ANY)
    text = F.array_join(F.zip_with(between, "names", lambda t, name: F.concat(t, F.coalesce(name, F.lit("")))), "")
    replaced = F.size(F.filter(F.arrays_zip("found", "names"), lambda p: p["found"] != p["names"]))
    return named.select(
        *(F.col("row")[c].alias(c) for c in documents.columns if c not in ("text", "n_replaced")),
        F.when(F.col("names").isNull(), F.col("row.text")).otherwise(text).alias("text"),
        F.when(F.col("names").isNull(), 0).otherwise(replaced).cast("long").alias("n_replaced"))
