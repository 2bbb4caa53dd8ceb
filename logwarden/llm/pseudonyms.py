"""Replacing personal data by pseudonyms of the same format.

Card and account numbers, phone and social security numbers, dates, IP and e-mail
addresses, secret tokens and access keys are found by pattern; card numbers, dates and IP addresses
must also be valid, so card-like numbers whose check digit is wrong stay as they are. Each value is then permuted within
the set of values of its format by a keyed Feistel network: digits stay digits, a
valid card number or IBAN stays valid, a date stays a date. The permutation depends on the key
and the format alone, so equal values get equal pseudonyms in every document and can
still be linked, while nobody without the key can go back.

Dates are found in digits, year first (1987-03-15, 1987/03/15) or last (15.03.1987, 3/15/87), and with English month
names (March 15, 1987). One date gets the same pseudonym in each of these forms, unless it is written with a year of two
digits or with a day or month of one between marks. Where the day and the month of a date could be exchanged, the
month counts as first between slashes, otherwise the day. Phone
numbers are found with a country code and in the national forms of North America, Britain,
France, Germany and Spain. Ten digits in a row that start with neither 0 nor a country
code stay, since they cannot be told from a count.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.batches import in_small_batches

_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()
_MONTHS = ("January|February|March|April|May|June|July|August|September|October|November|December").split("|")
_LETTERS = "abcdefghijklmnopqrstuvwxyz"

#: Countries by the length of their IBANs.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(
    rf"(?:{countries})\d\d(?:[ ]?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf"[ ]?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in _IBAN_COUNTRIES.items()
)
#: Year last; fields of one digit go with a short year only between slashes.
_DATE = "|".join(
    [rf"\d\d?{mark}\d\d?{mark}(?:19|20)\d\d|\d\d{mark}\d\d{mark}\d\d" for mark in (r"\.", "/", "-")] + [r"\d\d?/\d\d?/\d\d"]
)
#: National phone numbers: a trunk zero and an area; North American; Spanish.
_NATIONAL = r"""\(?0[1-9]\d{0,4}\)?[ ]?[/.-]?[ ]?(?:\d{5,8}|\d{3,4}[ .-]\d{3,5}|\d\d(?:[ .-]\d\d){2,3})
    |(?:\([2-9]\d\d\)[ ]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}
    |[67]\d{8}|[6-9]\d\d[ -]\d{3}[ -]\d{3}|[6-9]\d\d(?:[ -]\d\d){3}|[89]\d[ -]\d{3}[ -]\d\d[ -]\d\d"""
#: Every value below has a digit or an ``@``; lines without either are not searched.
_HINT = re.compile("[0-9@]")
PATTERN = re.compile(
    r"""(?<![A-Za-z0-9._%+-])(?P<email>[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})
    |(?<![\d.])(?P<ip>\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})(?![\d]|\.\d)
    |(?<![\w:.])(?P<ipv6>(?=[0-9A-Fa-f:]*:[0-9A-Fa-f]*:)[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7})(?![\w:])
    |(?<!\w)(?P<key>(?:AKIA|ASIA)[A-Z0-9]{16}|[spr]k_(?:live|test)_[A-Za-z0-9]{16,99}|gh[opsur]_[A-Za-z0-9]{36})(?!\w)
    |(?<![\w-])(?P<secret>[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\w-])
    |(?<!\w)(?=[A-Z]{2}\d\d)(?P<iban>""" + _IBAN + r""")(?!\w)
    |(?<![\d/-])(?P<iso_date>(?:19|20)\d\d(?:-\d\d-|/\d\d/)\d\d)(?![\d/-])
    |(?<!\w)(?P<named_date>(?:""" + "|".join(_MONTHS) + r""")[ ][1-9]\d?,[ ](?:19|20)\d\d
        |[1-9]\d?[ ](?:""" + "|".join(_MONTHS) + r""")[ ](?:19|20)\d\d)(?!\w)
    |(?<![\w./-])(?P<date>""" + _DATE + r""")(?![\w/-]|\.\d)
    |(?<![\d-])(?P<social>\d{3}-\d{2}-\d{4})(?![\d-])
    |(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\d)
    |(?<![\d.,])(?P<number>[2-6](?:[ -]?\d){12,18})(?![\d]|[.,]\d)
    |(?:(?<![\w.,+/-])|(?<=\b1[ .-]))(?P<national>""" + _NATIONAL + r""")(?!\w|[ .,-]\d{3}(?!\d))""",
    re.VERBOSE,
)


def _feistel(value: int, size: int, key: bytes, forward: bool) -> int:
    """A keyed permutation of ``range(size)``: Feistel rounds, repeated until within the range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(_ROUNDS) if forward else reversed(range(_ROUNDS)):
            if forward:
                left, right = right, left ^ _round(right, step, key, mask)
            else:
                left, right = right ^ _round(left, step, key, mask), left
        value = left << half | right
        if value < size:
            return value


def _round(half: int, step: int, key: bytes, mask: int) -> int:
    message = step.to_bytes(1, "big") + half.to_bytes((half.bit_length() + 7) // 8 or 1, "big")
    return int.from_bytes(hashlib.blake2b(message, key=key, digest_size=32).digest(), "big") & mask


def permute(value: int, size: int, key: bytes) -> int:
    """Another member of ``range(size)``: a keyed permutation that leaves no value in place.

    A step to the next value, taken within the Feistel network's order, moves every value
    (unless there is only one).
    """
    return _feistel((_feistel(value, size, key, False) + 1) % size, size, key, True)


def restore(value: int, size: int, key: bytes) -> int:
    """The inverse of :func:`permute`, for holders of the key."""
    return _feistel((_feistel(value, size, key, False) - 1) % size, size, key, True)


def _luhn_remainder(digits: str) -> int:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10


@lru_cache(maxsize=None)
def _days(month_first: bool, late: bool, widths: tuple[int, int, int]) -> array:
    """Ordinals of the dates that can be written in fields of these widths.

    Only those after the 12th of a month if ``late``, otherwise only the others, which are
    dates whether the day or the month is read first.
    """
    first = _FIRST_DAY if widths[2] == 4 else date(2000, 1, 1).toordinal()
    found = array("i")
    for ordinal in range(first, _LAST_DAY + 1):
        day = date.fromordinal(ordinal)
        fields = (day.month, day.day) if month_first else (day.day, day.month)
        if (day.day > 12) == late and all(value < 10**width for value, width in zip(fields, widths)):
            found.append(ordinal)
    return found


def _iban_remainder(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97


def _into_digits(text: str, digits: str) -> str:
    """``text`` with its digits replaced in turn, separators kept."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


class Pseudonymizer:
    """Pseudonyms for one secret key, as a function of single values and of texts.

    With ``inverse`` it turns pseudonyms back into the values they replaced.
    """

    def __init__(self, key: str, inverse: bool = False):
        self._key = key.encode()
        self._move = restore if inverse else permute
        self._known = lru_cache(maxsize=100_000)(self._replace)

    def _permute(self, kind: str, value: int, size: int) -> int:
        key = hashlib.blake2b(f"{kind}:{size}".encode(), key=self._key[:64], digest_size=32).digest()
        return self._move(value, size, key)

    def _digits(self, kind: str, text: str) -> str:
        digits = "".join(c for c in text if c.isdigit())
        return _into_digits(text, str(self._permute(kind, int(digits), 10 ** len(digits))).zfill(len(digits)))

    def _number(self, text: str) -> str | None:
        """Only valid card numbers, which stay valid and keep their first digit, the kind of card."""
        digits = "".join(c for c in text if c.isdigit())
        if _luhn_remainder(digits):
            return None
        size = 10 ** (len(digits) - 2)
        body = digits[0] + str(self._permute(f"card {digits[0]}", int(digits[1:-1]), size)).zfill(len(digits) - 2)
        return _into_digits(text, body + str(-_luhn_remainder(body + "0") % 10))

    def _characters(self, kind: str, text: str) -> str:
        """Letters and digits of ``text`` are permuted as one mixed-radix number."""
        value, size = 0, 1
        for c in text:
            radix = 10 if c.isdigit() else 26 if c.isalpha() else 1
            value = value * radix + (int(c) if c.isdigit() else _LETTERS.index(c.lower()) if c.isalpha() else 0)
            size *= radix
        shape = re.sub("[A-Za-z]", "a", re.sub("[0-9]", "0", text))
        value = self._permute(f"{kind} {shape}", value, size)
        made = []
        for c in reversed(text):
            if c.isdigit():
                value, digit = divmod(value, 10)
                made.append(str(digit))
            elif c.isalpha():
                value, letter = divmod(value, 26)
                made.append(_LETTERS[letter].upper() if c.isupper() else _LETTERS[letter])
            else:
                made.append(c)
        return "".join(reversed(made))

    def _email(self, text: str) -> str:
        name, at, host = text.partition("@")
        return self._characters("email", name) + at + host

    def _iban(self, text: str) -> str | None:
        """Keeps the country and the remainder that the check digits make: a valid IBAN stays valid."""
        plain = text.replace(" ", "")
        remainder, check = _iban_remainder(plain), plain[2:4]
        if remainder != 1 and sum(c.isdigit() for c in plain) < 13:
            return None
        body = self._characters(f"iban {plain[:2]}", plain[4:])
        if 2 <= int(check) <= 98:
            check = f"{(remainder - _iban_remainder(plain[:2] + '00' + body) - 2) % 97 + 2:02d}"
        new = iter(plain[:2] + check + body)
        return "".join(c if c == " " else next(new) for c in text)

    def _national(self, text: str) -> str | None:
        """Keeps the digits that mark the form: a trunk zero and the digit after it, or the first digit."""
        digits = "".join(c for c in text if c.isdigit())
        if len(digits) < 9:
            return None
        kept = 2 if digits[0] == "0" else 1
        return _into_digits(text, digits[:kept] + self._digits(f"national {digits[:kept]}", digits[kept:]))

    def _ip(self, text: str) -> str | None:
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        value = self._permute("ip", int.from_bytes(bytes(parts), "big"), 1 << 32)
        return ".".join(map(str, value.to_bytes(4, "big")))

    def _secret(self, text: str) -> str | None:
        if text.isdigit() or text.isalpha():
            return None
        made = f"{self._permute('secret', int(text, 16), 16 ** len(text)):0{len(text)}x}"
        return made.upper() if text.isupper() else made

    def _ipv6(self, text: str) -> str | None:
        try:
            value = int(ipaddress.IPv6Address(text))
        except ValueError:
            return None
        return str(ipaddress.IPv6Address(self._permute("ipv6", value, 1 << 128)))

    def _key_token(self, text: str) -> str:
        """Keeps the part that tells the kind of key."""
        start = text.rfind("_") + 1 or 4
        return text[:start] + self._characters("key", text[start:])

    def _day(self, day: date) -> date:
        """The pseudonym of a date, whatever form it is written in.

        Days after the 12th of a month stay so, which keeps it plain whether the day or the month is written first.
        """
        days = _days(False, day.day > 12, (2, 2, 4))
        place = self._permute(f"date {day.day > 12}", bisect_left(days, day.toordinal()), len(days))
        return date.fromordinal(days[place])

    def _iso_date(self, text: str) -> str | None:
        try:
            day = date.fromisoformat(text.replace("/", "-"))
        except ValueError:
            return None
        return _into_digits(text, self._day(day).strftime("%Y%m%d"))

    def _named_date(self, text: str) -> str | None:
        first, second, year = text.replace(",", "").split(" ")
        month_first = first in _MONTHS
        name, number = (first, second) if month_first else (second, first)
        try:
            made = self._day(date(int(year), _MONTHS.index(name) + 1, int(number)))
        except ValueError:
            return None
        name = _MONTHS[made.month - 1]
        return f"{name} {made.day}, {made.year}" if month_first else f"{made.day} {name} {made.year}"

    def _date(self, text: str) -> str | None:
        """Day, month and year in either order of the first two."""
        fields = re.split("[./-]", text)
        first, second, year = map(int, fields)
        month_first = second > 12 or (first <= 12 and "/" in text)
        day, month = (second, first) if month_first else (first, second)
        widths = tuple(map(len, fields))
        try:
            read = date(year if widths[2] == 4 else 2000 + year, month, day)
        except ValueError:
            return None
        if widths == (2, 2, 4):
            made = self._day(read)
        else:
            # only dates that can be written in as many digits
            days = _days(month_first, day > 12, widths)
            kind = f"date {month_first} {day > 12} {widths}"
            made = date.fromordinal(days[self._permute(kind, bisect_left(days, read.toordinal()), len(days))])
        values = (made.month, made.day) if month_first else (made.day, made.month)
        texts = [str(v).zfill(w) for v, w in zip((*values, made.year % 10 ** widths[2]), widths)]
        return _into_digits(text, "".join(texts))

    def _replace(self, kind: str, text: str) -> str | None:
        """The pseudonym of a value, or None if it is not valid for its kind."""
        if kind in ("phone", "social"):
            return self._digits(kind, text)
        make: dict[str, Callable[[str], str | None]] = {
            "email": self._email,
            "ip": self._ip,
            "ipv6": self._ipv6,
            "key": self._key_token,
            "named_date": self._named_date,
            "secret": self._secret,
            "iso_date": self._iso_date,
            "number": self._number,
            "iban": self._iban,
            "date": self._date,
            "national": self._national,
        }
        return make[kind](text)

    def text(self, text: str) -> tuple[str, int]:
        """``text`` with every personal value replaced, and how many were."""
        replaced = 0

        def swap(found: re.Match) -> str:
            nonlocal replaced
            made = self._known(found.lastgroup, found.group())
            replaced += made is not None
            return found.group() if made is None else made

        parts, done = [], 0
        while hint := _HINT.search(text, done):
            start = text.rfind("\n", done, hint.start()) + 1 or done
            end = text.find("\n", hint.start())
            end = len(text) if end < 0 else end
            parts += [text[done:start], PATTERN.sub(swap, text[start:end])]
            done = end
        return "".join(parts) + text[done:], replaced


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_replaced") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by pseudonyms; other columns stay.

    Adds ``count_col``, the number of values replaced (0 for null texts), unless it is None; if ``docs`` has a column
    of that name, that one stays and the new name gets underscores. Null and empty texts stay as they are.
    """

    def free(name: str) -> str:
        while name in docs.columns:
            name += "_"
        return name

    @F.pandas_udf("text string, n int")
    def replace(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pseudonyms = Pseudonymizer(key)
        for texts in batches:
            made = [(None, 0) if t is None else pseudonyms.text(t) for t in texts]
            yield pd.DataFrame(made, columns=["text", "n"])

    made = free("replaced")
    replaced = in_small_batches(docs).withColumn(made, replace(F.col(text_col)))
    if count_col:
        replaced = replaced.withColumn(free(count_col), F.col(f"{made}.n"))
    return replaced.withColumn(text_col, F.col(f"{made}.text")).drop(made)
