"""Format-preserving pseudonyms for personal numbers, dates and e-mail names.

Each value that passes its format's validation is replaced by another valid value
of the same format: a card number by a card number with a right check digit, a date
by a date. The replacement is a keyed permutation (a Feistel network) of the format's
values, so equal values get equal pseudonyms in all documents, different values stay
different, and no value is kept. Only the holder of the key can undo it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Country codes have one digit (1 and 7), two in the ranges named here, else three.
COUNTRY_CODE = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


@dataclass(frozen=True)
class Permutation:
    """A keyed permutation of 0 .. size-1 for each ``name``."""

    key: bytes

    def _mix(self, name: str, i: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(f"{name}/{i}/{half}".encode(), key=self.key, digest_size=16).digest())

    def _pass(self, name: str, x: int, size: int, forward: bool) -> int:
        """One way through the network; results outside the range go through again."""
        side = isqrt(max(size - 1, 0)) + 1
        while True:
            a, b = divmod(x, side)
            for i in range(ROUNDS) if forward else reversed(range(ROUNDS)):
                if forward:
                    a, b = b, (a + self._mix(name, i, b)) % side
                else:
                    a, b = (b - self._mix(name, i, a)) % side, a
            x = a * side + b
            if x < size:
                return x

    def move(self, name: str, x: int, size: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        """The pseudonym of ``x`` among the valid numbers below ``size``.

        ``x`` is enciphered, moved on by one and deciphered. So all numbers form one
        cycle, and none is its own pseudonym unless it is the only valid one.
        """
        while True:
            x = self._pass(name, (self._pass(name, x, size, True) + 1) % size, size, False)
            if valid(x):
                return x

    def back(self, name: str, x: int, size: int, valid: Callable[[int], bool] = lambda _: True) -> int:
        """The number whose pseudonym is ``x``."""
        while True:
            x = self._pass(name, (self._pass(name, x, size, True) - 1) % size, size, False)
            if valid(x):
                return x


def luhn_digit(payload: str) -> str:
    """The check digit that follows a card number's other digits."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(payload))]
    return str(-sum(x - 9 * (x > 9) for x in doubled) % 10)


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in shape)


def _card(found: str, to) -> str | None:
    digits = re.sub(r"\D", "", found)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    n = len(digits) - 2
    payload = digits[0] + f"{to(f'card{digits[0]}', int(digits[1:-1]), 10 ** n):0{n}d}"
    return _refill(found, payload + luhn_digit(payload))


def _phone(found: str, to) -> str | None:
    """The country code stays. Numbers in the form 212-555-0187, without one, belong to country 1.

    So a number has one pseudonym, however it is written. A zero in brackets, dialled only within the country, stays too.
    """
    shape = found.replace("(0)", "(o)")
    digits = re.sub(r"\D", "", shape)
    if not 8 <= len(digits) <= 15:
        return None
    country = COUNTRY_CODE.match(digits)[0] if found[0] == "+" else "1"
    written = country if found[0] == "+" else ""
    national = digits[len(written):]
    n = len(national)
    return _refill(shape, written + f"{to(f'phone{country}', int(national), 10 ** n):0{n}d}").replace("(o)", "(0)")


def _address(found: str, to) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, to("address", int.from_bytes(bytes(parts)), 1 << 32).to_bytes(4)))


def _social(found: str, to) -> str | None:
    def valid(x: int) -> bool:
        return x // 10 ** 6 not in (0, 666) and x < 9 * 10 ** 8 and x // 10 ** 4 % 100 > 0 and x % 10 ** 4 > 0

    x = int(found.replace("-", ""))
    return _refill(found, f"{to('social', x, 10 ** 9, valid):09d}") if valid(x) else None


def _account(found: str, to) -> str | None:
    """An IBAN: the country, the letters and the spaces stay, and the check digits are made right."""
    plain = found.replace(" ", "")
    number = lambda s: int("".join(str(int(c, 36)) for c in s))
    if number(plain[4:] + plain[:4]) % 97 != 1:
        return None
    digits = re.sub(r"\D", "", plain[4:])
    body = _refill(plain[4:], f"{to(f'account{plain[:2]}', int(digits), 10 ** len(digits)):0{len(digits)}d}")
    new = iter(plain[:2] + f"{98 - number(body + plain[:2] + '00') % 97:02d}" + body)
    return "".join(c if c == " " else next(new) for c in found)


def _date(found: str, to) -> str | None:
    """Year first; or day.month.year; or month/day/year, and day/month/year where only that can be meant.

    A date has one pseudonym in all notations. Days after the 12th stay after the 12th, and earlier ones
    earlier, so that the pseudonym is read in the same order as the date.
    """
    a, mark, b, _, c = re.split(r"([-/.])", found)
    order = (0, 1, 2) if len(a) == 4 else (2, 1, 0) if mark == "." or int(a) > 12 else (2, 0, 1)
    parts = [a, b, c]
    try:
        day = dt.date(*(int(parts[i]) for i in order))
    except ValueError:
        return None
    if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
        return None
    alike = lambda x: (dt.date.fromordinal(FIRST_DAY + x).day > 12) == (day.day > 12)
    new = dt.date.fromordinal(FIRST_DAY + to("date", day.toordinal() - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, alike))
    for i, value in zip(order, (new.year, new.month, new.day)):
        parts[i] = f"{value:0{len(parts[i])}d}"
    return mark.join(parts)


def _email(found: str, to) -> str | None:
    """The name before the @ keeps its length and its pattern of letters, digits and marks."""
    name, _, host = found.rpartition("@")
    sizes = [10 if c.isdigit() else 26 if c.isalpha() and c.isascii() else 1 for c in name]
    size, x = 1, 0
    for c, n in zip(name, sizes):
        size, x = size * n, x * n + (int(c, 36) - 10 * (n == 26) if n > 1 else 0)
    if size < 2:
        return None
    shape = "".join("9" if n == 10 else "a" if n == 26 else c for c, n in zip(name, sizes))
    x, new = to(f"email{shape}", x, size), []
    for c, n in zip(reversed(name), reversed(sizes)):
        x, d = divmod(x, n)
        letter = c if n == 1 else str(d) if n == 10 else chr(97 + d)
        new.append(letter.upper() if c.isupper() else letter)
    return f"{''.join(reversed(new))}@{host}"


#: What each kind of value looks like. Where two fit at one place, the first is tried.
FORMATS = {
    "date": (r"(?:\d{4}(?P<a>[-/.])\d{1,2}(?P=a)\d{1,2}|\d{1,2}(?P<b>[-/.])\d{1,2}(?P=b)\d{4})(?![-/.]?\d)", _date),
    "address": (r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "social": (r"\d{3}-\d{2}-\d{4}(?!-?\d)", _social),
    "card": (r"(?:\d{13,19}|\d{4}(?P<c>[ -])\d{4}(?P=c)\d{4}(?P=c)\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)", _card),
    "phone": (r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
              r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)", _phone),
}
NUMBERS = re.compile(r"(?<![\w.])(?=[\d+(])(?:" + "|".join(f"(?P<{k}>{p})" for k, (p, _) in FORMATS.items()) + r")(?!\w)")
ACCOUNTS = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
EMAILS = re.compile(r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def replace_values(text: str | None, permutation: Permutation) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not text:
        return text, 0
    done = 0

    def with_pseudonym(found: re.Match, make: Callable) -> str:
        nonlocal done
        new = make(found[0], permutation.move)
        done += new is not None
        return found[0] if new is None else new

    if "@" in text:
        text = EMAILS.sub(lambda m: with_pseudonym(m, _email), text)
    text = ACCOUNTS.sub(lambda m: with_pseudonym(m, _account), text)
    return NUMBERS.sub(lambda m: with_pseudonym(m, FORMATS[m.lastgroup][1]), text), done


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text", count_col: str = "n_pseudonyms") -> DataFrame:
    """Replace personal values in ``text_col`` of every row and count them in ``count_col``.

    Values that fail validation stay as they are, and so does all other text. A null
    text stays null with a count of 0. Rows and other columns are kept; an earlier
    column named ``count_col`` is replaced.
    """
    permutation = Permutation(key)

    @F.pandas_udf("text string, n int")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([replace_values(t, permutation) for t in texts], columns=["text", "n"])

    names = [c for c in docs.columns if c != count_col]
    return (docs.select(*[F.col(f"`{c}`") for c in names], run(text_col).alias("_new"))
            .withColumns({text_col: F.col("_new.text"), count_col: F.col("_new.n")}).drop("_new"))
