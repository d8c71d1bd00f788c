"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Candidates are validated first: card numbers by their check digit, account
numbers by their checksum, dates by the calendar, network addresses by their
range, phone numbers by their number of digits.  A valid one is read as a number in the range of its format, permuted
there by a keyed Feistel network, and written in the same format.  Equal
values get equal pseudonyms in all documents, however they are punctuated, and
without the key they can't be traced back.

Null and empty texts stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table, spread

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31

MAIL = re.compile(r"(?<![\w.%+-])([\w.%+-]{1,64}+)@((?:[\w-]{1,63}+\.)+[A-Za-z]{2,})")
START = re.compile(r"(?<![\w.])(?=[+(\d]|[A-Z]{2}\d\d)")
END = r"(?!\w|[.-]\d)"
SHAPES = {kind: re.compile(shape, re.X) for kind, shape in {
    "date": rf"(?:\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}){END}",
    "network": rf"\d{{1,3}}(?:\.\d{{1,3}}){{3}}{END}",
    "account": rf"[A-Z]{{2}}\d\d(?:[ ]?[A-Z0-9]{{4}}){{2,7}}(?:[ ]?[A-Z0-9]{{1,3}})?{END}",
    "insured": rf"\d{{3}}-\d\d-\d{{4}}{END}",
    "card": rf"\d(?:[ -]?\d){{12,18}}{END}",
    # Groups of digits after a plus sign, a leading zero or a code in brackets, up to a date or a network address.
    # A blank after seven digits or more ends the number.
    "phone": r"""
        (?=\(?(?:\+|00?)[1-9] | \([1-9]\d\d?\)) [(+]{0,2}\d+
        (?:(?:[ \u00a0\u202f]?[()/.-]{1,2}[ ]? | (?<!\d{7})[ \u00a0\u202f](?!(?:\d{1,3}(?:\.\d{1,3}){3}
            | \d{4}-\d\d-\d\d | \d\d?[./]\d\d?[./]\d{4})(?![\w]|[.-]\d)))\d+){0,9}(?!\w)""",
    # Without any of these signs only the usual groups of a local number tell it.
    "local phone": rf"""
        (?:(?:\(\d{{2,4}}\)[ ]?|\d{{2,4}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}
        | [6-9]\d\d(?:[ .-]\d\d){{3}} | [89]\d[ .-]\d{{3}}(?:[ .-]\d\d){{2}}){END}""",
}.items()}
#: Country code, and the digits that follow it where their number is fixed.
COUNTRY = re.compile(r"\(?(?:\+|00)(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
FIXED_LENGTHS = {"1": 10, "33": 9, "34": 9}
SECRET = re.compile(r"""(?i)(?<=["'= :])[0-9a-f]{32,64}(?![0-9a-z])""")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size - 1: a balanced Feistel network, repeated until it falls in the range."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            told = f"{kind}:{size}:{turn}:{right}".encode()
            left, right = right, left ^ int.from_bytes(hashlib.blake2b(told, key=key).digest(), "big") & mask
        value = left << half | right
        if value < size:
            return value


def _characters(text: str, key: bytes, kind: str, letters: int = 26) -> str:
    """Permute the digits and the ASCII letters of a text; case and all else stay."""
    value, size, spots = 0, 1, []
    for i, c in enumerate(text):
        if c.isascii() and c.isalnum():
            base = 10 if c.isdigit() else letters
            value, size = value * base + (int(c) if base == 10 else ord(c.lower()) - 97), size * base
            spots.append((i, base))
    value, made = permute(value, size, key, kind), list(text)
    for i, base in reversed(spots):
        value, digit = divmod(value, base)
        made[i] = str(digit) if base == 10 else chr(97 + digit) if text[i].islower() else chr(65 + digit)
    return "".join(made)


def _check_digit(digits: str) -> str:
    """The last digit of a card number, from those before it."""
    doubled = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-doubled % 10)


def _refill(form: str, digits: str) -> str:
    """Put new digits into the places of the old ones."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in form)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    made = _characters(digits[:-1], key, "card")
    return _refill(text, made + _check_digit(made))


def _checksum(country: str, rest: str) -> int:
    return int("".join(str(int(c, 36)) for c in rest + country)) % 97


def _account(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    if _checksum(plain[:4], plain[4:]) != 1:
        return None
    rest = _characters(plain[4:], key, "account " + plain[:2])
    made = iter(f"{plain[:2]}{98 - _checksum(plain[:2] + '00', rest):02}{rest}")
    return "".join(c if c == " " else next(made) for c in text)


def _network(text: str, key: bytes) -> str | None:
    parts = list(map(int, text.split(".")))
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "network")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    """Year first with '-', day first with '.', month first with '/'."""
    parts = list(map(int, re.split(r"\D", text)))
    order = (0, 1, 2) if "-" in text else (2, 1, 0) if "." in text else (2, 0, 1)
    try:
        day = (date(*[parts[i] for i in order]) - FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    new = FIRST_DAY + timedelta(permute(day, DAYS, key, "date"))
    return new.strftime("%Y-%m-%d" if "-" in text else "%d.%m.%Y" if "." in text else "%m/%d/%Y")


def _insured(text: str, key: bytes) -> str | None:
    valid = text[:3] not in ("000", "666") and text[0] != "9" and text[4:6] != "00" and text[7:] != "0000"
    return _characters(text, key, "insured") if valid else None


def _local_phone(text: str, key: bytes, start: int = 0) -> str:
    """The same number with other punctuation gets the same digits; those before ``start`` and a first zero stay."""
    digits = re.sub(r"\D", "", text[start:])
    tenth = 10 ** (len(digits) - 1)
    low, size = (0, tenth) if digits[0] == "0" else (tenth, 9 * tenth)
    new = low + permute(int(digits) - low, size, key, "phone")
    return text[:start] + _refill(text[start:], f"{new:0{len(digits)}}")


def _phone(text: str, key: bytes) -> str | None:
    """The country code and the zero before an area code stay, so a number gets the same digits with either."""
    country = COUNTRY.match(text)
    code, start = (country[1], country.end()) if country else (None, 0)
    zero = re.compile(r"\D*0").match(text, start) if code != "1" else None
    start = zero.end() if zero else start
    digits = len(re.sub(r"\D", "", text[start:]))
    if code in FIXED_LENGTHS:
        least = most = FIXED_LENGTHS[code]
    elif code:
        least, most = 7, (15 if "+" in text and code != "49" else 13) - len(code)
    elif not zero:
        least, most = 9, 10
    elif re.match(r"\(?0\d\b", text):  # pairs of digits, all with the same mark between them
        least, most = 9, 9 if len(set(re.findall(r"\D+", text.lstrip("(")))) == 1 else 0
    else:
        least, most = 8, 0 if re.fullmatch(r"\d{5}-\d{4}", text) else 11  # that would be a postal code
    return _local_phone(text, key, start) if least <= digits <= most else None


KINDS: dict[str, Callable[[str, bytes], str | None]] = {
    "date": _date, "network": _network, "account": _account, "insured": _insured, "card": _card, "phone": _phone,
    "local phone": _local_phone}
#: Kinds that can be followed by other digits: if the whole match isn't valid, its first groups can be.
OPEN_ENDED = {"phone", "card", "account"}


def _beginnings(text: str, kind: str) -> list[str]:
    """The text and, for some kinds, the shorter ones that end before a separator, longest first."""
    ends = [m.end() for m in re.finditer(r"\w(?=\W+\w)", text)] if kind in OPEN_ENDED else []
    return [text, *[text[:end] for end in reversed(ends) if SHAPES[kind].fullmatch(text[:end])]]


def _numbers(text: str, key: bytes) -> tuple[str, int]:
    """Replace what has one of the shapes and is valid, and go on behind it.

    Inside of what isn't valid only phone numbers are looked for, and cards if it could have been one.
    """
    made, done, found, at, taken, failed = [], 0, 0, 0, 0, ""
    while start := START.search(text, at):
        at = start.start()
        for kind, shape in SHAPES.items():
            inside = at < taken and kind != "phone" and not kind == failed == "card"
            match = None if inside else shape.match(text, at)
            if not match:
                continue
            part, new = next(((p, n) for p in _beginnings(match[0], kind) if (n := KINDS[kind](p, key)) is not None),
                             (None, None))
            if new is not None:
                made += [text[done:at], new]
                done = at = at + len(part)
                found += 1
                break
            if kind != "phone":
                taken, failed = max(taken, match.end()), kind
        else:
            at += 1
    return "".join([*made, text[done:]]), found


def pseudonymize(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many it has."""
    if not text:
        return text, 0
    text, found = _numbers(text, key)

    def mail(match: re.Match) -> str:
        nonlocal found
        found += 1
        return f"{_characters(match[1], key, 'mail ' + match[2].lower())}@{match[2]}"

    def secret(match: re.Match) -> str:
        nonlocal found
        found += 1
        return _characters(match[0], key, "secret", letters=6)

    text = SECRET.sub(secret, text)
    return MAIL.sub(mail, text) if "@" in text else text, found


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``doc`` (the row as it came), its ``text`` with pseudonyms, and ``replaced``, their number."""

    @F.pandas_udf("text string, replaced long")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymize(t, key.encode()) for t in texts], columns=["text", "replaced"])

    return docs.select(F.struct("*").alias("doc"), replace("text").alias("new")).select("doc", "new.*")


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "replace this key") -> DataFrame:
    """Every document's text with pseudonyms for its personal data."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pseudonyms(spread(docs), key).select("doc.doc_id", "text", "replaced")
