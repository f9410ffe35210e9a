"""Format-preserving pseudonyms for personal data, in Spark expressions only.

Numbers, addresses and dates found in a text are permuted by a keyed Feistel
network over their own format: digits stay digits, separators stay in place, a
card number keeps a right check digit and a date stays a date.  The same value
and key always give the same pseudonym, so records stay linked across documents,
and different values never share one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\p{L}\p{N}_.%+-])[\p{L}\p{N}_.%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
IP = rf"(?<![0-9.]){OCTET}(?:\.{OCTET}){{3}}(?![0-9]|\.[0-9])"
SECRET = r"(?i:(?<=(?:password|passwd|token|secret|api_key) ?[=:] ?[\"']?))[A-Za-z0-9_+/-]{12,}|(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
#: Digits, spaces and hyphens in a row, with enough digits for a card number.
RUN = r"(?<![0-9+])[0-9](?=(?:[ -]?[0-9]){12})[0-9 -]*+"
#: Card numbers as they are grouped: in fours, 4-6-5 or 4-6-4, and without a gap.
CARD = r"(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9])"
#: Longer and rarer ones: a rest after four groups of four, or a few long groups that stand alone.
LONG_CARD = r"(?:[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}(?![0-9])|(?<![0-9][ -])[0-9]{4,11}(?:[ -][0-9]{4,11}){1,3}(?![ -]?[0-9]))"
#: Account numbers: country, check digits and up to 30 characters, mostly in fours.
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
DIGIT = r"[ .()-]{0,2}[0-9]"
#: Numbers of countries where all have the same length, so that a number behind them stays apart.
FIXED_PHONE = rf"(?<![0-9])\+(?:(?:1|7|44|91)(?:[ .-]?\(0\))?(?:{DIGIT}){{10}}|(?:31|33|34|41|48|61)(?:[ .-]?\(0\))?(?:{DIGIT}){{9}})(?![0-9])"
PHONE = rf"{FIXED_PHONE}|" r"(?<![0-9])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
#: Without a country: 555-010-9999, (555) 010-9999, and numbers that begin with a trunk 0.
NATIONAL_PHONE = (
    r"(?<![0-9]|[0-9A-Z][ .-])(?:(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}"
    r"|\(?0[1-9][0-9]{1,3}\)?[ /-](?:[0-9]{5,8}|[0-9]{3,4}[ -][0-9]{3,4}))(?![0-9]|[.-][0-9]| [0-9]{4})"
)
SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
ISO_DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9-])"
DOT_DATE = r"(?<![0-9.])[0-3][0-9]\.[01][0-9]\.(?:19|20)[0-9]{2}(?![0-9])"
SLASH_DATE = r"(?<![0-9/])[0-3][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2}(?![0-9/])"
#: Tried in this order at every place of a text, after card numbers have been replaced.
ANY = "|".join([EMAIL, SECRET, IP, ISO_DATE, DOT_DATE, SLASH_DATE, SOCIAL, PHONE, NATIONAL_PHONE])
#: Found in or before each of them, and quick to look for.
HINT = "[0-9@=:]|AKIA"

#: 1900-01-01 to 2099-12-31 are 73,049 days, 17 times 4,297: a date is a pair of numbers below these.
FIRST_DAY, DAY_SIZES = "1900-01-01", (17, 4297)


def feistel(values: Column, sizes: Column, key: str, kind: str) -> Column:
    """Permute an array of numbers below their ``sizes`` under a key.

    Each round adds to one half, number by number and modulo its size, what a
    keyed hash makes of the other half; the halves then change places.  Every
    round can be undone, so the whole is a permutation of the format.
    """
    n = F.size(values)
    half = F.floor(n / 2).cast("int")
    begin = F.struct(
        F.slice(values, F.lit(1), half).alias("a"),
        F.slice(sizes, F.lit(1), half).alias("a_sizes"),
        F.slice(values, half + 1, n).alias("b"),
        F.slice(sizes, half + 1, n).alias("b_sizes"),
    )

    def turn(state: Column, step: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), F.array_join(state["b"].cast("array<string>"), ","))

        def mixed(pair: Column, i: Column) -> Column:
            digest = F.substring(F.sha2(F.concat_ws("|", seed, i.cast("string")), 256), 1, 12)
            return (pair["v"] + F.conv(digest, 16, 10).cast("long")) % pair["size"]

        pairs = F.zip_with(state["a"], state["a_sizes"], lambda v, size: F.struct(v.alias("v"), size.alias("size")))
        return F.struct(state["b"].alias("a"), state["b_sizes"].alias("a_sizes"), F.transform(pairs, mixed).alias("b"), state["a_sizes"].alias("b_sizes"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), begin, turn, lambda s: F.concat(s["a"], s["b"]))


def longs(x: Column) -> Column:
    return x.cast("array<bigint>")


def permuted(value: Column, key: str, kind: str) -> Column:
    """Permute the ASCII digits and letters of a text among their kind; all else stays."""
    codes = F.transform(F.split(value, ""), F.ascii)

    def first(c: Column) -> Column:
        return F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c)

    def size(c: Column) -> Column:
        return F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1)

    mixed = feistel(longs(F.transform(codes, lambda c: F.when(size(c) > 1, c - first(c)).otherwise(0))), longs(F.transform(codes, size)), key, kind)
    changed = F.zip_with(mixed, codes, lambda v, c: F.when(size(c) > 1, F.char(v + first(c))))
    return F.array_join(F.zip_with(changed, F.split(value, ""), lambda v, c: F.coalesce(v, c)), "")


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of a number's digits from the right, every second one doubled; ``doubled`` is 0 if the last one is."""

    def add(total: Column, pair: Column) -> Column:
        twice = pair["d"] * 2
        return total + F.when(pair["i"] % 2 == doubled, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(pair["d"])

    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.struct((F.ascii(d) - 48).alias("d"), i.alias("i")))
    return F.aggregate(numbers, F.lit(0), add)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card(value: Column, key: str) -> Column:
    """Permute all but the last digit of a valid card number, which is then computed anew."""
    body = permuted(F.left(value, F.length(value) - 1), key, "card")
    check = (10 - luhn_sum(digits_of(body), 0) % 10) % 10
    return F.concat(body, check.cast("string"))


def cards_replaced(run: Column, key: str) -> Column:
    """A run of digits with the valid card numbers in it replaced, whatever numbers stand beside them.

    Candidates begin at every group of digits.  Those that begin like the cards
    of the large issuers come first, then the usual groupings.
    """
    every = F.concat(*(F.regexp_extract_all(run, F.lit(rf"(?<![0-9])(?=({form}))"), F.lit(1)) for form in (CARD, LONG_CARD)))
    valid = F.filter(every, lambda c: F.length(digits_of(c)).between(13, 19) & (luhn_sum(digits_of(c), 1) % 10 == 0))
    ordered = F.concat(F.filter(valid, lambda c: c.rlike("^[3-6]")), F.filter(valid, lambda c: ~c.rlike("^[3-6]")))

    def replaced(text: Column, c: Column) -> Column:
        return F.regexp_replace(text, F.concat(F.lit("(?<![0-9])"), c, F.lit("(?![0-9])")), card(c, key))

    return F.aggregate(F.array_distinct(ordered), run, replaced)


def remainder(text: Column) -> Column:
    """What an account number leaves over modulo 97, with letters as 10 to 35."""

    def add(total: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97

    return F.aggregate(F.split(F.replace(text, F.lit(" ")), ""), F.lit(0), add)


def iban(value: Column, key: str) -> Column:
    """Permute a valid account number within its country, and compute its check digits anew."""
    country, number = F.left(value, F.lit(2)), F.substr(value, F.lit(5))
    new = permuted(number, key, "iban")
    check = F.lpad((98 - remainder(F.concat(new, country, F.lit("00")))).cast("string"), 2, "0")
    return F.when(remainder(F.concat(number, F.left(value, F.lit(4)))) == 1, F.concat(country, check, new)).otherwise(value)


def slash_date(value: Column, key: str) -> Column:
    """Permute 02/28/1987 among dates that begin with the month, and 28/02/1987 among those that can't."""
    day_first = "dd/MM/yyyy"

    def step(found: Column, _: Column) -> Column:
        # A date that could begin with the month is permuted again, until one can't.
        return F.when((found == value) | (F.left(found, F.lit(2)) <= "12"), date(found, day_first, key)).otherwise(found)

    return F.when(F.left(value, F.lit(2)) <= "12", date(value, "MM/dd/yyyy", key)).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(64)), value, step))


def date(value: Column, form: str, key: str) -> Column:
    """Permute a valid date among all days of 1900 to 2099."""
    day = F.try_to_timestamp(value, F.lit(form)).cast("date")
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
    pair = longs(F.array(F.floor(number / DAY_SIZES[1]), number % DAY_SIZES[1]))
    mixed = feistel(pair, longs(F.array(*map(F.lit, DAY_SIZES))), key, "date")
    days = F.aggregate(mixed, F.lit(0).cast("bigint"), lambda total, v: total * DAY_SIZES[1] + v).cast("int")
    return F.coalesce(F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), days), form), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` found; a value that isn't valid stays as it is."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    octets = longs(F.split(value, r"\."))
    name, place = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    country = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[^0-9])|^\+[0-9]", 0)
    return (
        F.when(value.contains("@"), F.concat(permuted(name, key, "email"), F.lit("@"), place))
        .when(whole(IP), F.array_join(feistel(octets, longs(F.array_repeat(F.lit(256), 4)), key, "ip").cast("array<string>"), "."))
        .when(whole(ISO_DATE), date(value, "yyyy-MM-dd", key))
        .when(whole(DOT_DATE), date(value, "dd.MM.yyyy", key))
        .when(whole(SLASH_DATE), slash_date(value, key))
        .when(whole(SOCIAL), permuted(value, key, "social"))
        .when(whole(NATIONAL_PHONE), F.concat(F.regexp_extract(value, r"^\(?0?", 0), permuted(F.regexp_replace(value, r"^\(?0?", ""), key, "phone")))
        .when(value.startswith("+"), F.concat(country, permuted(F.substr(value, F.length(country) + 1), key, "phone")))
        .otherwise(permuted(value, key, "secret"))
    )


def each_replaced(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """The text with every match of a pattern changed."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change)
    joined = F.array_join(F.zip_with(F.split(text, pattern, -1), F.concat(found, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike(HINT) & text.rlike(pattern), joined).otherwise(text)


def pseudonymised(text: Column, key: str) -> Column:
    """The text with every personal value replaced by its pseudonym; null stays null."""

    def number(found: Column) -> Column:
        return F.when(found.rlike("^[A-Z]"), iban(found, key)).otherwise(cards_replaced(found, key))

    # Digits of an account number are no card number.
    without_cards = F.transform(F.array(text), lambda t: each_replaced(t, f"{IBAN}|{RUN}", number))
    return F.transform(without_cards, lambda t: each_replaced(t, ANY, lambda value: pseudonym(value, key)))[0]


def n_personal(text: Column) -> Column:
    """How many values in a text look personal; 0 for null."""
    return F.when(text.rlike(HINT), F.regexp_count(text, F.lit(rf"{IBAN}|{ANY}|(?<![0-9]){CARD}|(?<![0-9]){LONG_CARD}"))).otherwise(0).cast("long")
