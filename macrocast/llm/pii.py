"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

E-mail addresses, IPv4 addresses, payment cards (Luhn) and international phone numbers are always reported. Bank
accounts (IBAN, mod 97) and local phone numbers are reported when checksum and context give them enough score.
Offsets count code points, the end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrocast.llm.texts import prepare

ALWAYS = ["email", "ip", "card", "phone"]
KINDS = [*ALWAYS, "iban", "local_phone"]
MIN_SCORE = 0.6
# How far from a span, in characters, its context words may stand.
REACH = 40

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile("[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![+0-9A-Za-z])\(?0[0-9](?:[ ()/-]?[0-9]){6,11}(?![0-9A-Za-z])")

# Score of a confirmed span of each kind, and the words nearby that raise or lower it.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4}
HINTS = {
    "email": re.compile("(?i)mail|contact"),
    "ip": re.compile(r"(?i)\bip\b|address|host|server"),
    "card": re.compile("(?i)card|visa|credit|karte|carte|tarjeta"),
    "phone": re.compile("(?i)phone|call|tel|mobile|fax"),
    "iban": re.compile("(?i)iban|bank|account|konto|compte|cuenta"),
    "local_phone": re.compile("(?i)phone|call|tel[.:]|mobile|fax"),
}
DOUBTS = re.compile(r"(?i)version|order|invoice|serial|isbn|example")


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN without spaces has the right check digits."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(letter, 36)) for letter in moved)) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # the first character that no address before has used
    at = text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at + 1):
            start = free + len(text[free:at].rstrip(LOCAL_PART))
            if start < at:
                yield start, domain.end()
                free = domain.end()
        free = max(free, at + 1)
        at = text.find("@", at + 1)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for match in IBAN.finditer(text):
        span = match[0]
        while len(span) >= 15 and not mod97(span.replace(" ", "")):
            span = span.rpartition(" ")[0]  # the last group may be a word in capitals
        if len(span) >= 15:
            yield match.start(), match.start() + len(span)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checksum are right."""
    for start, end in _emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14 and 14 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 10 <= len(_digits(match[0])) <= 15:
            yield "phone", *match.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for match in LOCAL_PHONE.finditer(text):
        yield "local_phone", *match.span()


def find(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of all personal data in a text, by start, then by kind as listed in KINDS."""
    found = []
    for kind, start, end in _proposed(text):
        before, after = text[max(0, start - REACH) : start], text[end : end + REACH]
        hinted = HINTS[kind].search(before) or HINTS[kind].search(after)
        score = SCORES[kind] + 0.2 * bool(hinted) - 0.2 * bool(DOUBTS.search(before))
        if kind in ALWAYS or score >= MIN_SCORE - 1e-9:
            found.append((kind, start, end, round(min(score, 1.0), 2)))
    taken = [span for span in found if span[0] in ALWAYS]
    return sorted(
        (s for s in found if s[0] in ALWAYS or not any(s[1] < t[2] and t[1] < s[2] for t in taken)),
        key=lambda span: (span[1], KINDS.index(span[0])),
    )


def personal_data(docs: DataFrame, text: str | Column = "text") -> Column:
    """Column with an array of (kind, start, end, score) for each whole text; a null text has none."""
    prepare(docs.sparkSession)
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = [field.name for field in kind.value_type]
        for batch in batches:
            yield pa.array([[dict(zip(names, s)) for s in find(t.as_py() or "")] for t in batch], kind)

    return spans(text)
