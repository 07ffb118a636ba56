"""Format-preserving pseudonyms for personal data in texts.

Card numbers, bank accounts, phone numbers, network addresses, mail addresses and
dates are recognised by their form and checked (check digits, calendar, ranges).
Each value becomes a number within its format, goes through a keyed Feistel
permutation and is written back in the same form. Equal values therefore get
equal pseudonyms in every document, different ones stay different, and nobody
without the key can tell the original.
"""

from __future__ import annotations

import re
from datetime import date
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.session import prepare

ROUNDS = 8
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

#: Characters of a bank account number by country.
ACCOUNT_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}
#: Digits after the country code, where a country has one length for its phone numbers.
PHONE_DIGITS = {"1": 10, "7": 10, "27": 9, "30": 10, "31": 9, "33": 9, "34": 9, "40": 9, "41": 9, "44": 10, "45": 8,
                "47": 8, "48": 9, "52": 10, "56": 9, "57": 10, "61": 9, "65": 8, "90": 10, "91": 10, "351": 9,
                "420": 9, "421": 9, "852": 8}
SHORTEST_PHONE = 7
#: Country code of a phone number, with the zero that is only dialled within the country.
COUNTRY = re.compile(r"\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:[ .-]?\(0\))?")


def form(pattern: str) -> re.Pattern:
    return re.compile(pattern, re.VERBOSE | re.ASCII)


MAIL = form(r"(?<![\w.+-])[\w.+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.)+[A-Za-z]{2,24}\b")
ACCOUNT = form(r"\b[A-Z]{2}\d{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?\b")
#: Stretches of digits and what may stand between them; all forms below lie within one.
NUMBERS = form(r"[+(]?\d(?:[ .()/+-]{0,2}\d){3,}")
#: A card starts and ends where a group of digits does.
CARD = r"(?<![\d.+])(?<!(?<!\d)-)(?:%s)(?!\d|-(?!\d))"
GROUPED = r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
#: Kind, form and whether a value may start or end at any group within a match. Surer forms come first, so that
#: a number next to a value is not taken for a part of it.
NUMBER_FORMS = [
    ("address", form(r"(?<![\d.+])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"), True),
    ("date", form(r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./])\d{2}\1\d{4})(?![\d/-])"), True),
    ("card", form(CARD % r"\d{13,19}"), True),
    ("card", form(CARD % rf"(?=[3-6]|2[2-7]){GROUPED}"), True),
    ("phone", form(r"""(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}
                         |\(\d{3}\)[ ]?\d{3}[ .-]\d{4}|\d{3}([ .-])\d{3}\1\d{4})(?!\w)"""), True),
    ("card", form(CARD % GROUPED), True),
    ("card", form(CARD % r"\d{3,16}(?:[ -]\d{3,16}){1,5}"), True),
    ("card", form(r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d-])"), False),
]


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``value`` in a keyed permutation of 0 to ``size - 1``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            mixed = blake2b(right.to_bytes(width, "big"), key=key, digest_size=min(64, width + 8),
                            person=f"{i}{kind}{size % 10**6}".encode()[:16]).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:  # otherwise walk on along the cycle until back inside the format
            return value


def alphabet(char: str) -> str:
    """The characters that may stand in the place of ``char``; empty where it stays."""
    for first, last in ("09", "az", "AZ"):
        if first <= char <= last:
            return "".join(map(chr, range(ord(first), ord(last) + 1)))
    return ""


def permute_text(text: str, key: bytes, kind: str) -> str:
    """Permute all ASCII letters and digits of ``text`` within their kind, as one mixed-radix number."""
    value, size = 0, 1
    for c in text:
        if a := alphabet(c):
            value, size = value * len(a) + a.index(c), size * len(a)
    if size == 1:
        return text
    value = permute(value, size, key, kind)
    out = []
    for c in reversed(text):
        if a := alphabet(c):
            value, at = divmod(value, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


def refill(form: str, chars: str) -> str:
    """``form`` with its letters and digits replaced by ``chars`` in order."""
    following = iter(chars)
    return "".join(next(following) if c.isalnum() else c for c in form)


def luhn_digit(payload: str) -> str:
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def account_check(country: str, rest: str) -> str:
    number = int("".join(str(int(c, 36)) for c in f"{rest}{country}00"))
    return f"{98 - number % 97:02d}"


def pseudonym(kind: str, value: str, key: bytes) -> str | None:
    """The pseudonym of a value, or None where it fails its check."""
    plain = re.sub(r"[ -]", "", value)
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return None
        payload = permute_text(plain[:-1], key, kind)
        return refill(value, payload + luhn_digit(payload))
    if kind == "account":
        country, rest = plain[:2], plain[4:]
        if account_check(country, rest) != plain[2:4]:
            return None
        rest = permute_text(rest, key, kind)
        return refill(value, country + account_check(country, rest) + rest)
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255:
            return None
        number = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, kind)
        return ".".join(map(str, number.to_bytes(4, "big")))
    if kind == "date":
        numbers = [int(n) for n in re.split(r"\D", value)]
        orders = [(0, 1, 2)] if value[4] == "-" else [(2, 1, 0), (2, 0, 1)]
        for order in orders:
            try:
                day = date(*(numbers[i] for i in order)).toordinal()
            except ValueError:
                continue
            if FIRST_DAY <= day <= LAST_DAY:
                day = date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind))
                fields = dict(zip(order, (f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}")))
                return refill(value, "".join(fields[i] for i in range(3)))
        return None
    if kind == "mail":
        name, _, top = value.rpartition(".")
        return f"{permute_text(name, key, kind)}.{top}"
    country = COUNTRY.match(value)
    head = country.group() if country else ""
    digits = re.sub(r"\D", "", value[len(head):])
    if len(digits) < SHORTEST_PHONE:
        return None
    # Where lengths vary, a number that follows may be taken in: later digits leave the pseudonym of earlier ones as it is.
    sure = PHONE_DIGITS.get(country.group(1), SHORTEST_PHONE) if country else len(digits)
    new = permute_text(digits[:sure], key, kind)
    for i in range(sure, len(digits)):
        new += permute_text(digits[i], blake2b(digits[:i].encode(), key=key).digest(), kind)
    return head + refill(value[len(head):], new)


def likely_ends(kind: str, value: str) -> list[int]:
    """Where a value that starts like ``value`` may end, likeliest first: other numbers or words may follow it."""
    if kind == "account":
        usual, least, most = ACCOUNT_LENGTHS.get(value[:2]), 12, 35
    elif kind == "card":
        usual, least, most = 16, 13, 19
    elif kind == "phone" and (country := COUNTRY.match(value)):
        before = sum(map(str.isdigit, country.group()))
        usual, least, most = before + PHONE_DIGITS.get(country.group(1), 0), before + SHORTEST_PHONE, 15
    else:
        return [len(value)]
    ends = {sum(map(str.isalnum, value[:g.end()])): g.end() for g in re.finditer("[A-Z0-9]+", value)}
    return [ends[n] for n in sorted(ends, key=lambda n: (n != usual, -n)) if least <= n <= most]


def replacer(key: bytes):
    """A function from a text to its pseudonymised form and the number of values replaced."""
    known = lru_cache(maxsize=100_000)(lambda kind, value: pseudonym(kind, value, key))

    def replace(text: str | None) -> tuple[str | None, int]:
        if not text:
            return text, 0
        replaced = []

        def take(kind: str, pattern: re.Pattern, cut: bool, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
            """Replace the values of one form within ``spans`` and return the spans between them."""
            left = []
            for start, end in spans:
                at = start
                while found := pattern.search(text, at, end):
                    value, first = found.group(), found.start()
                    for size in likely_ends(kind, value) if cut else [len(value)]:
                        new = known(kind, value[:size])
                        if new is not None:
                            replaced.append((first, first + size, new))
                            left.append((start, first))
                            start = at = first + size
                            break
                    else:
                        at = first + 1 if cut else found.end()
                left.append((start, end))
            return left

        spans = [(0, len(text))]
        if "@" in text:
            spans = take("mail", MAIL, True, spans)
        spans = take("account", ACCOUNT, True, spans)
        # One character more, as some forms depend on what follows.
        spans = [(n.start(), n.end() + 1) for span in spans for n in NUMBERS.finditer(text, *span)]
        for kind, pattern, cut in NUMBER_FORMS if spans else []:
            spans = take(kind, pattern, cut, spans)
        parts, at = [], 0
        for start, end, new in sorted(replaced):
            parts += text[at:start], new
            at = end
        return "".join(parts) + text[at:], len(replaced)

    return replace


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of values replaced.

    ``key`` has 1 to 64 bytes. Texts keep their length apart from network
    addresses. Null texts stay null, empty ones empty; all rows and other columns
    stay as they are, but a column named ``n_replaced`` is overwritten. Values that
    fail their check, such as digits without a valid check digit, stay.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("text string, n int")
    def replaced(texts: pd.Series) -> pd.DataFrame:
        replace = replacer(key)
        return pd.DataFrame([replace(t) for t in texts], columns=["text", "n"])

    done = docs.drop("n_replaced").withColumn("_replaced", replaced(F.col("text").cast("string")))
    return (done.withColumn("text", F.col("_replaced.text")).withColumn("n_replaced", F.col("_replaced.n"))
            .drop("_replaced"))
