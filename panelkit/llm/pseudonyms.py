"""Pseudonyms for numbers and dates in text that keep their format.

Payment card numbers with a valid check digit, international phone numbers, IPv4 addresses and
calendar dates are replaced by another value of the same kind and spelling. A keyed Feistel network
permutes the values of each kind, so equal values get equal pseudonyms in every document, different
values never share one, and who holds the key can undo them. Numbers that fail validation stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Assigned country calling codes: two of one digit, these of two digits, and all others of three.
COUNTRY_CODE = (
    "^(?:1|7|20|27|30|31|32|33|34|36|39|40|41|43|44|45|46|47|48|49|51|52|53|54|55|56|57|58"
    r"|60|61|62|63|64|65|66|81|82|84|86|90|91|92|93|94|95|98|\d{3})"
)
TRUNK_ZERO, TRUNK_MARK = r"\(0\)", "(\uE000)"  # a zero only for calls within the country
FIRST_DAY, DAYS = "1900-01-01", 73049  # up to 2099-12-31
DAY_FACTORS = (17, 4297)  # their product is DAYS

IPV4 = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4})(?![\d/-])"
_GROUP = rf"(?:[ .-]?(?!{IPV4}|{DATE})\d{{1,4}})"
PHONE = (
    r"\+(?=(?:[ .()-]{0,3}\d){7})\d{1,3}[ .-]?(?:\(\d\) ?)?"
    rf"(?:\(?\d{{2,4}}\)?{_GROUP}{{2,3}}|\(?\d\)?{_GROUP}{{2,4}})(?!\d)"
)
# A whole row of digit groups; the card numbers in it are found by their check digits.
CARD = rf"(?<![\d+-])(?=\d(?:[ -]?\d){{12}})\d++(?:[ -](?!{IPV4}|{DATE})\d++)*+(?!-)"
PRINTED = r"^(?:\d{4,}[ -])*\d{3,}[ -]?$"  # groups of a card number that stands beside other numbers
PRINTED_GROUPS = 5
ANY = "|".join((IPV4, DATE, PHONE, CARD))


def _feistel(left: Column, right: Column, sizes: tuple[Column, Column], kind: str, key: str, undo: bool) -> Column:
    """Permute pairs (left, right) with 0 <= left < sizes[0] and 0 <= right < sizes[1].

    Each round adds a keyed hash of one half to the other, modulo its size.
    """
    first, second = sizes

    def shift(half: Column, turn: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), first, second, turn, half)
        return F.conv(F.substring(F.sha2(text, 256), 1, 14), 16, 10).cast("long")

    def turned(pair: Column, turn: Column) -> Column:
        sign = -1 if undo else 1
        on_left = F.pmod(pair["left"] + sign * F.pmod(shift(pair["right"], turn), first), first)
        on_right = F.pmod(pair["right"] + sign * F.pmod(shift(pair["left"], turn), second), second)
        even = turn % 2 == 0
        return F.struct(
            F.when(even, on_left).otherwise(pair["left"]).alias("left"),
            F.when(even, pair["right"]).otherwise(on_right).alias("right"),
        )

    turns = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.array(*map(F.lit, turns)), start, turned)


def _permute_digits(digits: Column, kind: str, key: str, undo: bool) -> Column:
    """Permute strings of 2 to 36 digits among those of the same length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    left = F.substr(digits, F.lit(1), half)
    right = F.substr(digits, half + 1)
    sizes = (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), rest).cast("long"))
    pair = _feistel(left, right, sizes, kind, key, undo)
    # A one-element transform names the pair, so that it is computed once.
    both = F.transform(
        F.array(pair),
        lambda p: F.concat(
            F.lpad(p["left"].cast("string"), half, F.lit("0")), F.lpad(p["right"].cast("string"), rest, F.lit("0"))
        ),
    )
    return both[0]


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a string of digits, of which the last is the check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.pmod(d.cast("int") * 2, F.lit(10)) + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d)


def _check_digit(body: Column) -> Column:
    return F.pmod(-_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")


def _spell_like(digits: Column, original: Column) -> Column:
    """Put the digits in the places of the original's digits; other characters stay."""

    def place(mark: Column, i: Column) -> Column:
        seen = F.length(F.regexp_replace(F.substr(original, F.lit(1), i + 1), r"\D", ""))
        return F.when(mark.rlike(r"\d"), F.substr(digits, seen, F.lit(1))).otherwise(mark)

    return F.array_join(F.transform(F.split(original, ""), place), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _run_text(groups: Column, first: Column, count: Column) -> Column:
    """Text of up to PRINTED_GROUPS groups. Reads single items, as a slice would copy the whole row."""
    return F.concat_ws("", *(F.when(count > k, F.get(groups, first + k)) for k in range(PRINTED_GROUPS)))


def _card_marks(groups: Column) -> Column:
    """Where the card numbers are in a row of digit groups: one byte a group.

    A letter starts a card number and tells its number of groups (A one, B two), a hyphen continues
    it, and a dot stands for a group outside. Any run of whole groups may be a card number. Where valid
    ones overlap, 16 digits go first, then the longest, then the leftmost. Short groups count only if the
    row holds nothing else, or tables of small numbers would be changed.
    """
    size = F.size(groups)

    def run(first: Column, count: Column, text: Column) -> Column:
        def described(digits: Column) -> Column:
            length = F.length(digits)
            valid = F.when(length.between(13, 19), _luhn_sum(digits) % 10 == 0).otherwise(False)
            order = ((length != 16).alias("unusual"), (-length).alias("shortness"))
            return F.when(valid, F.struct(*order, first.alias("first"), count.alias("count")))

        return _once(F.regexp_replace(text, r"\D", ""), described)

    def runs_from(first: Column) -> Column:
        def printed(count: Column) -> Column:
            return _once(
                _run_text(groups, first, count), lambda text: F.when(text.rlike(PRINTED), run(first, count, text))
            )

        counts = F.filter(F.sequence(F.lit(1), F.lit(PRINTED_GROUPS)), lambda n: (n <= size - first) & (n < size))
        return F.array_compact(F.transform(counts, printed))

    def add(marks: Column, r: Column) -> Column:
        place, count = r["first"] + 1, r["count"]
        free = F.substr(marks, place, count) == F.repeat(F.lit("."), count).cast("binary")
        mark = F.rpad(F.char(count + 64), count, F.lit("-")).cast("binary")
        return F.when(free, F.overlay(marks, mark, place)).otherwise(marks)

    whole = F.array_compact(F.array(run(F.lit(0), size, F.array_join(groups, ""))))
    within = F.flatten(F.transform(F.sequence(F.lit(0), size - 1), runs_from))
    return F.aggregate(F.array_sort(F.concat(whole, within)), F.repeat(F.lit("."), size).cast("binary"), add)


def _digit_groups(value: Column) -> Column:
    """Groups of digits, each with the separator after it."""
    return F.split(value, r"(?<=[ -])")


def _card_number(value: Column, key: str, undo: bool) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    body = _permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), "card", key, undo)
    return F.transform(F.array(body), lambda b: _spell_like(F.concat(b, _check_digit(b)), value))[0]


def _card(value: Column, key: str, undo: bool) -> Column:
    """Replace the card numbers in a row of digit groups; the other groups stay."""

    def rebuilt(groups: Column, marks: Column) -> Column:
        def part(group: Column, i: Column) -> Column:
            mark = F.substr(marks, i + 1, F.lit(1)).cast("string")
            count = F.ascii(mark) - 64
            text = F.when(count == F.size(groups), value).otherwise(_run_text(groups, i, count))
            card = _once(text, lambda number: _card_number(number, key, undo))
            return F.when(mark == ".", group).when(mark == "-", "").otherwise(card)

        return F.array_join(F.transform(groups, part), "")

    return _once(
        _digit_groups(value), lambda groups: _once(_card_marks(groups), lambda marks: rebuilt(groups, marks))
    )


def _phone(value: Column, key: str, undo: bool) -> Column:
    """The country code stays, the digits after it change, however they are grouped."""
    spelling = F.regexp_replace(value, TRUNK_ZERO, TRUNK_MARK)
    digits = F.regexp_replace(spelling, r"\D", "")
    code = F.regexp_extract(digits, COUNTRY_CODE, 0)
    number = _permute_digits(F.substr(digits, F.length(code) + 1), "phone", key, undo)
    spelled = F.transform(F.array(number), lambda n: _spell_like(F.concat(code, n), spelling))[0]
    return F.replace(spelled, F.lit(TRUNK_MARK), F.lit("(0)"))


def _ipv4(value: Column, key: str, undo: bool) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    size = F.lit(1 << 16)
    pair = _feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (size, size), "ipv4", key, undo)

    def spelled(p: Column) -> Column:
        halves = (p["left"], p["right"])
        return F.concat_ws(".", *(part for half in halves for part in (F.floor(half / 256), half % 256)))

    changed = F.transform(F.array(pair), spelled)
    return F.when(F.array_max(parts) < 256, changed[0]).otherwise(value)


def _date(value: Column, key: str, undo: bool) -> Column:
    """Dates from 1900 to 2099 as year-month-day or day, month, year; others stay."""
    mark = F.substr(value, F.lit(3), F.lit(1))
    pattern = F.when(value.rlike(r"^\d{4}"), "yyyy-MM-dd").when(mark == ".", "dd.MM.yyyy").otherwise("dd/MM/yyyy")
    first_day = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.call_function("try_to_date", value, pattern), first_day)
    first, second = map(F.lit, DAY_FACTORS)
    pair = _feistel(F.floor(day / second), day % second, (first, second), "date", key, undo)
    changed = F.transform(
        F.array(pair),
        lambda p: F.call_function("date_format", F.date_add(first_day, (p["left"] * second + p["right"]).cast("int")), pattern),
    )
    return F.when(day.between(0, DAYS - 1), changed[0]).otherwise(value)


def pseudonym(value: Column, key: str, undo: bool = False) -> Column:
    """Pseudonym of one matched number or date; with ``undo`` the value behind a pseudonym."""
    return (
        F.when(value.rlike(f"^(?:{IPV4})$"), _ipv4(value, key, undo))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key, undo))
        .when(value.startswith("+"), _phone(value, key, undo))
        .otherwise(_card(value, key, undo))
    )


def pseudonymize(
    docs: DataFrame, key: str, text_col: str = "text", count_col: str = "replaced", undo: bool = False
) -> DataFrame:
    """Replace the numbers and dates in ``text_col``; ``count_col`` tells how many changed.

    Other columns and the rest of the text stay as they are; a null text stays null with count 0.
    The key must be the same for all documents whose values are to stay linked. Anyone who has it
    can undo the pseudonyms, so keep it apart from the data.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    swaps = F.transform(found, lambda value: F.struct(value.alias("old"), pseudonym(value, key, undo).alias("new")))

    def changes(swap: Column) -> Column:
        """One, or the number of cards in a row of digit groups."""
        is_row = swap["old"].rlike(r"^\d[\d -]*$") & ~swap["old"].rlike(f"^(?:{DATE})$")
        marks = _once(_digit_groups(swap["old"]), _card_marks).cast("string")
        cards = F.when(is_row, F.length(F.regexp_replace(marks, "[^A-Z]", ""))).otherwise(1)
        return F.when(swap["old"] == swap["new"], 0).otherwise(cards)

    has_digits = F.coalesce(text.rlike(ANY), F.lit(False))
    none = F.array().cast("array<struct<old:string,new:string>>")
    swapped = docs.withColumn("_swaps", F.when(has_digits, swaps).otherwise(none))
    between = F.split(text, ANY, -1)
    rebuilt = F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get(F.col("_swaps"), i)["new"], F.lit("")))), ""
    )
    return (
        swapped.withColumn(count_col, F.aggregate("_swaps", F.lit(0), lambda total, s: total + changes(s)))
        .withColumn(text_col, F.when(F.size("_swaps") > 0, rebuilt).otherwise(text))
        .drop("_swaps")
    )
