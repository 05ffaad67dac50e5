"""Replacing personal numbers, dates and addresses by keyed pseudonyms of the same format.

A value that passes its format's check becomes a number below the count of valid values,
which a Feistel network permutes under the key. The result is written in the same format,
check digits included. Equal values get equal pseudonyms in every document, different values
different ones, and with the key the permutation can be undone.

A NULL text stays NULL. Numbers that fail their check are not personal data and stay. Repeated
rows change alike, and the work grows in proportion to a text's length.
"""

from __future__ import annotations

import re
from bisect import bisect, insort
from collections.abc import Callable
from datetime import date, datetime
from functools import cache
from hashlib import blake2b, shake_256
from ipaddress import IPv4Address
from math import isqrt
from unicodedata import category

ROUNDS = 8
#: Names before an @ are permuted in parts of so many characters.
PART = 64
FIRST_DAY, DAYS = date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal() - date(1900, 1, 1).toordinal()

#: Country codes of two digits. Those that start with 1 or 7 have one digit, all others three.
TWO_DIGIT_CODES = frozenset(
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)


def permute(value: int, size: int, key: bytes) -> int:
    """Where a keyed permutation of the numbers below ``size`` sends ``value``. Keys of any length count whole."""
    half = isqrt(size - 1) + 1
    width = half.bit_length() // 8 + 1
    secret = blake2b(key).digest() + size.to_bytes(2 * width, "big")
    while True:
        left, right = divmod(value, half)
        for step in range(ROUNDS):
            mixed = shake_256(secret + bytes([step]) + right.to_bytes(width, "big")).digest(width + 8)
            left, right = right, (left + int.from_bytes(mixed, "big")) % half
        value = left * half + right
        if value < size:
            return value


def refill(pattern: str, digits: str) -> str:
    """``pattern`` with its digits replaced one by one."""
    new = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(new), pattern)


def check_digit(digits: str) -> str:
    """The digit that completes a card number."""
    doubled = (int(digit) * (2 - place % 2) for place, digit in enumerate(reversed(digits)))
    return str(-sum(value - 9 * (value > 9) for value in doubled) % 10)


def card(text: str, key: bytes) -> str:
    digits = re.sub(r"[^0-9]", "", text)
    if check_digit(digits[:-1]) != digits[-1]:
        return text
    new = f"{permute(int(digits[:-1]), 10 ** (len(digits) - 1), key):0{len(digits) - 1}}"
    return refill(text, new + check_digit(new))


def phone(text: str, key: bytes) -> str:
    """The country code stays; the digits after it change, however they are set apart."""
    digits = re.sub(r"[^0-9]", "", text)
    code = 1 if digits[0] in "17" else 2 if digits[:2] in TWO_DIGIT_CODES else 3
    size = len(digits) - code
    return refill(text, f"{digits[:code]}{permute(int(digits[code:]), 10**size, key):0{size}}")


def address(text: str, key: bytes) -> str:
    try:
        number = int(IPv4Address(text))
    except ValueError:
        return text
    return str(IPv4Address(permute(number, 1 << 32, key)))


def day(text: str, key: bytes) -> str:
    """Year first, or day, month and year, or month, day and year where that alone is a date.

    Days after the 12th stay after it, so that the new date is read in the same order as the old one.
    """
    digits = re.sub(r"[^0-9]", "", text)
    for order in ("%Y%m%d",) if text[:4].isdigit() else ("%d%m%Y", "%m%d%Y"):
        try:
            old = datetime.strptime(digits, order).date()
            break
        except ValueError:
            continue
    else:
        return text
    number = old.toordinal() - FIRST_DAY
    if not 0 <= number < DAYS:
        return text
    while True:
        number = permute(number, DAYS, key)
        new = date.fromordinal(FIRST_DAY + number)
        if (new.day > 12) == (old.day > 12):
            return refill(text, new.strftime(order))


@cache
def alphabet(char: str) -> str:
    """The characters that may stand for ``char``: digits or letters of its own script and case, or only itself."""
    if not char.isalnum():
        return char
    first = ord(char) & ~0xFF
    return "".join(other for other in map(chr, range(first, first + 0x100)) if category(other) == category(char) and other.isascii() == char.isascii())


def mailbox(text: str, key: bytes) -> str:
    """Letters and digits before the @ change, each within its own kind.

    Each part of a long name is permuted under a key that depends on the parts before it.
    """
    name, host = text.rsplit("@", 1)
    parts = []
    for start in range(0, len(name), PART):
        part = name[start : start + PART]
        kinds = [alphabet(char) for char in part]
        value, total = 0, 1
        for char, kind in zip(part, kinds):
            value, total = value * len(kind) + kind.index(char), total * len(kind)
        value, new = permute(value, total, key), []
        for kind in reversed(kinds):
            value, place = divmod(value, len(kind))
            new.append(kind[place])
        parts.append("".join(reversed(new)))
        key = blake2b(key + parts[-1].encode()).digest()
    return "".join(parts) + "@" + host


#: Formats in the order in which they are tried at one place.
FORMATS: dict[str, tuple[str, Callable[[str, bytes], str]]] = {
    "mailbox": (r"(?<![\w\u0300-\u036f.+-])[\w\u0300-\u036f.+-]+@[\w-]+(?:\.[\w-]+)+", mailbox),
    "phone": (r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])", phone),
    "day": (r"(?<![0-9])(?:[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4})(?![0-9])", day),
    "address": (r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])", address),
    "card": (r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])", card),
}
PATTERNS = {name: (re.compile(pattern), change) for name, (pattern, change) in FORMATS.items()}


def pseudonymised(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and how many there were."""
    spans: list[tuple[int, int, str]] = []
    for name, (pattern, change) in PATTERNS.items():
        if name == "mailbox" and "@" not in text or name == "phone" and "+" not in text:
            continue
        for match in pattern.finditer(text):
            first, last = match.span()
            place = bisect(spans, (first, last))
            free = (place == 0 or spans[place - 1][1] <= first) and (place == len(spans) or last <= spans[place][0])
            if free and (new := change(match[0], key)) != match[0]:
                insort(spans, (first, last, new))
    parts, done = [], 0
    for first, last, new in spans:
        parts += text[done:first], new
        done = last
    return "".join([*parts, text[done:]]), len(spans)
