"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A keyed permutation maps every value to another of its kind: a valid card number
to a valid card number, a date to a date.  Equal values get equal pseudonyms in
every document, so records stay linked, and whoever holds the key can undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.storage import table
from eventide.llm.words import slices

ROUNDS = 8
#: Letters and digits that are permuted together; longer values are permuted in stretches, each keyed by the one before.
STRETCH = 1000
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()

#: Country codes of one and two digits; all others have three.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What may stand between two digits of an international number, such as the zero that is only dialled at home.
GAP = r"(?:[ .-]?\(0\)[ .-]?|[ .-]?\(|\)[ .-]?|[ ./-])?"
#: Where all numbers of a country have the same length, it tells where they end; others end with their last group of digits.
INTERNATIONAL = rf"""\+(?:(?:(?:45|47)(?:{GAP}\d){{8}} | (?:31|33|34|41|48|61|351|420)(?:{GAP}\d){{9}} | (?:1|7|30|44|90|91)(?:{GAP}\d){{10}})(?![\w-])
  | \d(?:{GAP}\d){{7,14}}(?![\w-]))"""

NUMBER = re.compile(rf"""(?<!\w)(?<!\d[.])(?:
    (?P<ymd>\d{{4}}-\d\d-\d\d) | (?P<dmy>\d\d?([./])\d\d?\3\d{{4}}) | (?P<ip>\d{{1,3}}(?:\.\d{{1,3}}){{3}}) | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
  | (?P<card>\d{{13,19}} | \d{{4}}([ -])\d{{4}}\7\d{{4}}\7\d{{4}} | \d{{4}}([ -])\d{{6}}\8\d{{5}})
  | (?P<iban>[A-Z]{{2}}\d\d(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?)
)(?![\w-]) | (?P<phone>(?<![\w+])(?:{INTERNATIONAL} | (?:\(\d{{3}}\)|\d{{3}}(?=[.-]))[ .-]?\d{{3}}[ .-]?\d{{4}}(?![\w-])))""", re.VERBOSE | re.ASCII)
EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]+)(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)")


class Permutation:
    """A keyed one-to-one mapping of 0 .. size-1 onto itself, for any size.

    A balanced Feistel network permutes the next even number of bits; results
    outside the range are permuted again until they fall inside.
    """

    def __init__(self, key: bytes):
        self.key = key

    def mix(self, half: int, turn: int, label: str, size: int, bits: int) -> int:
        """As many bits as a half has, from a keyed hash of the other one."""
        if bits > 256:
            data = f"{label}/{size:x}/{turn}/{half:x}".encode()
            return int.from_bytes(hashlib.shake_256(len(self.key).to_bytes(1, "big") + self.key + data).digest(-(-bits // 8)), "big")
        data = f"{label}/{size}/{turn}/{half}".encode()
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=32).digest(), "big")

    def __call__(self, value: int, size: int, label: str, undo: bool = False) -> int:
        bits = max(1, ((size - 1).bit_length() + 1) // 2)
        mask = (1 << bits) - 1
        while True:
            left, right = value >> bits, value & mask
            for turn in reversed(range(ROUNDS)) if undo else range(ROUNDS):
                if undo:
                    left, right = right ^ (self.mix(left, turn, label, size, bits) & mask), left
                else:
                    left, right = right, left ^ (self.mix(right, turn, label, size, bits) & mask)
            value = left << bits | right
            if value < size:
                return value


def luhn(digits: str) -> int:
    """The sum that is a multiple of ten for valid card numbers."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))


def remainder(iban: str) -> int:
    """The account number's remainder by 97, which is 1 if it is valid."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97


class Pseudonyms:
    """The pseudonym of each kind of value; ``undo`` gives the value back."""

    def __init__(self, key: bytes, undo: bool = False):
        self.permute, self.undo = Permutation(key), undo

    def spelled(self, text: str, label: str, keep: int = 0) -> str:
        """Permute the letters and digits after the first ``keep`` ones, each within its own alphabet; the rest stays."""
        sets = [next((s for s in (DIGITS, LOWER, UPPER) if c in s), "") for c in text]
        free = [i for i, s in enumerate(sets) if s][keep:]
        out = list(text)
        for start in range(0, max(len(free), 1), STRETCH):
            stretch = free[start : start + STRETCH]
            value, size = 0, 1
            for i in stretch:
                value, size = value * len(sets[i]) + sets[i].index(text[i]), size * len(sets[i])
            value = self.permute(value, size, label, self.undo)
            for i in reversed(stretch):
                value, k = divmod(value, len(sets[i]))
                out[i] = sets[i][k]
            known = out if self.undo else text  # the value itself, in both directions
            label = f"{label.partition('/')[0]}/{hashlib.sha256((label + ''.join(known[i] for i in stretch)).encode()).hexdigest()}"
        return "".join(out)

    def day(self, year: int, month: int, day: int) -> datetime.date:
        """Days above 12 stay above 12, so that day and month can be told apart in the pseudonym as in the date."""
        n = datetime.date(year, month, day).toordinal()
        if not FIRST_DAY <= n <= LAST_DAY:
            raise ValueError("not a date of a living person")
        while True:
            n = FIRST_DAY + self.permute(n - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date", self.undo)
            new = datetime.date.fromordinal(n)
            if (new.day > 12) == (day > 12):
                return new

    def ymd(self, text: str) -> str:
        return self.day(*map(int, text.split("-"))).isoformat()

    def dmy(self, text: str) -> str:
        """The month comes first only where the second number can't be one."""
        mark = "." if "." in text else "/"
        first, second, year = map(int, text.split(mark))
        if second > 12:
            return self.day(year, first, second).strftime(f"%m{mark}%d{mark}%Y")
        return self.day(year, second, first).strftime(f"%d{mark}%m{mark}%Y")

    def ip(self, text: str) -> str:
        return str(ipaddress.IPv4Address(self.permute(int(ipaddress.IPv4Address(text)), 1 << 32, "ip", self.undo)))

    def ssn(self, text: str) -> str:
        return self.spelled(text, "ssn")

    def phone(self, text: str) -> str:
        """Keeps the country code; a number is linked however its digits are grouped."""
        code = re.match(COUNTRY, re.sub(r"\D", "", text)) if text[0] == "+" else None
        before, zero, after = text.partition("(0)") if code else (text, "", "")
        new = self.spelled(before + after, "phone", len(code[0]) if code else 0)
        return new[: len(before)] + zero + new[len(before) :]

    def card(self, text: str) -> str:
        """Keeps the issuer's first digit and makes the check digit right."""
        digits = re.sub(r"\D", "", text)
        if luhn(digits) % 10:
            raise ValueError("not a card number")
        new = self.spelled(digits[:-1], "card", 1)
        new += str(-luhn(new + "0") % 10)
        return re.sub(r"\d", lambda _, it=iter(new): next(it), text)

    def iban(self, text: str) -> str:
        """Keeps the country and makes the check digits right."""
        plain = text.replace(" ", "")
        if remainder(plain) != 1:
            raise ValueError("not an account number")
        new = self.spelled(plain[4:], "iban")
        letters = iter(f"{plain[:2]}{98 - remainder(plain[:2] + '00' + new):02}{new}")
        return re.sub(r"\S", lambda _: next(letters), text)

    def replace(self, text: str) -> tuple[str, int]:
        """The text with every value that is valid for its kind replaced, and how many were."""
        count = 0

        def number(m: re.Match) -> str:
            nonlocal count
            try:
                new = getattr(self, m.lastgroup)(m[0])
            except ValueError:
                return m[0]
            count += 1
            return new

        text = NUMBER.sub(number, text)
        if "@" in text:
            text, n = EMAIL.subn(lambda m: self.spelled(m[1], "email") + m[2], text)
            count += n
        return text, count


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``doc_id``, the ``text`` with pseudonyms, and ``n_replaced``.

    Null texts stay null and count no values; repeated rows get equal results;
    other columns are dropped.
    """
    names = Pseudonyms(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(None, 0) if t is None else names.replace(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([t for t, _ in found], pa.string()), pa.array([n for _, n in found], pa.int32())],
                                             names=["doc_id", "text", "n_replaced"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, text string, n_replaced int")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table with pseudonyms.

    The key comes from the setting ``eventide.pseudonym.key``; without it a fixed
    public one is used, which links values but protects nobody.
    """
    return pseudonymize(table(spark, folder, "documents"), spark.conf.get("eventide.pseudonym.key", "public example key").encode()[:64])
