"""Personal numbers, dates and addresses replaced by pseudonyms of the same format.

A keyed Feistel network permutes all values a format allows: card numbers
with a right check digit onto such numbers, dates onto dates.  Equal values
get equal pseudonyms in every document, different values different ones,
and whoever holds the key can undo it.
"""

from __future__ import annotations

import hashlib
import os
import re
from datetime import date
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_CONF = "spark.cardwatch.pseudonym.key"
ROUNDS = 10
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", re.A)
NUMBER = re.compile(r"""(?<![\w.])(?:
    (?P<ymd>\d{4}-\d\d-\d\d) | (?P<dmy>\d\d\.\d\d\.\d{4}) | (?P<mdy>\d\d/\d\d/\d{4})
  | (?P<ip>\d{1,3}(?:\.\d{1,3}){3})
  | (?P<phone>\+\d{1,3}[ ]?(?:\(\d{2,4}\)|\d{2,4})[ -]?\d{3}[ -]?\d{2,4}) | (?P<social>\d{3}-\d\d-\d{4})
  | (?P<card>\d(?:[ -]?\d){12,18})
)(?![\w]|[.-]\d)""", re.X | re.A)


class Permutation:
    """Keyed permutations of the numbers below any limit, by a Feistel network and cycle walking."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()

    def _sides(self, size: int) -> tuple[int, int]:
        low = 1
        while low * low < size:
            low *= 2
        return -(-size // low), low

    def _mix(self, kind: str, size: int, turn: int, half: int) -> int:
        text = f"{kind}:{size}:{turn}:{half}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self.key, digest_size=32).digest(), "little")

    def forward(self, value: int, size: int, kind: str) -> int:
        high, low = self._sides(size)
        while True:
            a, b = divmod(value, low)
            for turn in range(ROUNDS):
                if turn % 2:
                    b = (b + self._mix(kind, size, turn, a)) % low
                else:
                    a = (a + self._mix(kind, size, turn, b)) % high
            value = a * low + b
            if value < size:
                return value

    def backward(self, value: int, size: int, kind: str) -> int:
        high, low = self._sides(size)
        while True:
            a, b = divmod(value, low)
            for turn in reversed(range(ROUNDS)):
                if turn % 2:
                    b = (b - self._mix(kind, size, turn, a)) % low
                else:
                    a = (a - self._mix(kind, size, turn, b)) % high
            value = a * low + b
            if value < size:
                return value


def check_digit(payload: str) -> str:
    """Last digit of a card number (mod 10 with every second digit doubled)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


class Pseudonyms:
    """Replaces values in texts; ``undo`` gives the originals back."""

    def __init__(self, key: bytes, undo: bool = False):
        permutation = Permutation(key)
        self.move = lru_cache(100_000)(permutation.backward if undo else permutation.forward)

    def digits(self, value: str, kind: str) -> str:
        """A number of as many digits; one without leading zero keeps that."""
        least = 10 ** (len(value) - 1) if len(value) > 1 and value[0] != "0" else 0
        size = 10 ** len(value) - least if least else 10 ** max(len(value) - 1, 0) if len(value) > 1 else 10
        return str(self.move(int(value) - least, size, kind) + least).zfill(len(value))

    def card(self, value: str) -> str:
        if check_digit(value[:-1]) == value[-1]:
            payload = self.digits(value[:-1], "card")
            return payload + check_digit(payload)
        while True:  # numbers without a right check digit stay so
            value = self.digits(value, "account")
            if check_digit(value[:-1]) != value[-1]:
                return value

    def day(self, year: str, month: str, day: str) -> tuple[str, str, str] | None:
        try:
            at = date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
        except ValueError:
            return None
        if not 0 <= at < _DAYS:
            return None
        new = date.fromordinal(self.move(at, _DAYS, "date") + _FIRST_DAY)
        return f"{new.year:04}", f"{new.month:02}", f"{new.day:02}"

    def name(self, value: str) -> str:
        """Letters become letters of the same case, digits digits; other marks stay."""
        kinds = [("a", 26) if c.islower() else ("A", 26) if c.isupper() else ("0", 10) for c in value if c.isalnum()]
        number, size = 0, 1
        for c, (base, radix) in zip(filter(str.isalnum, value), kinds):
            number, size = number * radix + ord(c) - ord(base), size * radix
        number, out = self.move(number, size, "name" + "".join(b for b, _ in kinds)), []
        for base, radix in reversed(kinds):
            number, at = divmod(number, radix)
            out.append(chr(ord(base) + at))
        return "".join(out.pop() if c.isalnum() else c for c in value)

    def _number(self, found: re.Match) -> str:
        kind, value = found.lastgroup, found[0]
        if kind in ("ymd", "dmy", "mdy"):
            parts = dict(zip(kind, re.split(r"\D", value)))
            new = self.day(parts["y"], parts["m"], parts["d"])
            mark = value[4 if kind == "ymd" else 2]
            return value if new is None else mark.join(dict(zip("ymd", new))[k] for k in kind)
        if kind == "ip":
            parts = [int(p) for p in value.split(".")]
            if max(parts) > 255:
                return value
            moved = self.move(int.from_bytes(bytes(parts), "big"), 2**32, "ip")
            return ".".join(map(str, moved.to_bytes(4, "big")))
        start = re.match(r"\+\d{1,3}(?=[ (])|", value)[0] if kind == "phone" else ""
        plain = re.sub(r"\D", "", value[len(start):])
        new = iter(self.card(plain) if kind == "card" else self.digits(plain, kind))
        return start + re.sub(r"\d", lambda _: next(new), value[len(start):])

    def replace(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were looked at."""
        text, names = EMAIL.subn(lambda m: self.name(m[0]) if "_" not in m[0] else
                                 "_".join(self.name(p) if p else p for p in m[0].split("_")), text) if "@" in text else (text, 0)
        text, numbers = NUMBER.subn(self._number, text)
        return text, names + numbers


def pseudonymise(docs: DataFrame, key: str | None = None, text_col: str = "text", undo: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in the text, and ``n_replaced``.

    Covers card and account numbers of 13 to 19 digits, phone numbers with a
    country code, social security numbers, IPv4 addresses, the names of
    e-mail addresses, and dates from 1900 to 2099; dates and addresses that
    do not exist stay.  The key is ``key``, else the session's
    ``spark.cardwatch.pseudonym.key``, else a fresh one, which links values
    within this result only.  NULL texts stay NULL.
    """
    secret = (key or docs.sparkSession.conf.get(KEY_CONF, None) or os.urandom(32).hex()).encode()

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        names = Pseudonyms(secret, undo)
        return pd.DataFrame([(None, 0) if t is None else names.replace(t) for t in texts], columns=["text", "n"])

    done = docs.withColumn("_done", replace(F.col(text_col)))
    return done.select(*[F.col("_done.text").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns
                         if c != "n_replaced"], F.col("_done.n").alias("n_replaced"))
