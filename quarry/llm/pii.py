"""Personal data in texts, plain or disguised, with the exact characters that hold it.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
in the text as it stands.  Disguised ones are found in a normalised copy:
look-alike characters become ASCII, spelled digits become digits and written
out "at" and "dot" become signs.  The copy remembers which source characters
each piece came from, so what is found there is reported by its place in the
source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import words

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Usual ways to write a card or phone number, also right beside other digits and signs.
CARD_SHAPE = re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
PHONE_SHAPE = re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])")

#: Cyrillic and Greek letters that look like Latin ones, and dashes and dots that look like ASCII.
LOOK_ALIKES = dict(
    zip(
        "аАВсСеЕНіІјЈкКМоОрРѕЅТуУхХαΑΒΕΖΗΙΚΜΝοΟρΡΤΥΧνι‐‑‒–—−․。",
        "aABcCeEHiIjJkKMoOpPsSTyYxXaABEZHIKMNoOpPTYXvi------..",
        strict=True,
    )
)
INVISIBLE = "­​‌‍⁠﻿"
#: Digits from zero to nine in English, German, French and Spanish.
SPELLED_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(i) for line in SPELLED_DIGITS for i, word in enumerate(line.split())}

SPELLED = "|".join(sorted(DIGIT_OF, key=len, reverse=True))
#: Nothing here begins inside a word or a run of white space, so the first line skips these places.
DISGUISE = re.compile(
    r"(?!\B\w|(?<=\s)\s)(?:"
    rf"(?P<at>\s*[(\[{{<]\s*(?:at|@)\s*[)\]}}>]\s*|\s+at\s+(?=[\w-]+(?:\s+dot\s+|\s*[(\[{{<]\s*(?:dot|\.)\s*[)\]}}>])))"
    r"|(?P<dot>\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|\s+dot\s+)"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|(?:{SPELLED})\b))"
    rf"|\b(?P<digit>{SPELLED})\b)",
    re.IGNORECASE,
)
DIGIT = re.compile("[0-9]")
NOT_ASCII = re.compile(r"[^\x00-\x7f]")


def digits_in(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(c) for c in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def ips(text: str) -> Iterator[Span]:
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield m.span()


def cards(text: str, pattern: re.Pattern = CARD) -> Iterator[Span]:
    for m in pattern.finditer(text):
        digits = digits_in(m[0]) if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def phones(text: str, pattern: re.Pattern = PHONE) -> Iterator[Span]:
    for m in pattern.finditer(text):
        if 8 <= len(digits_in(m[0])) <= 15:
            yield m.span()


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Identifiers in the text as it stands, leftmost first and not overlapping within a kind."""
    digits = DIGIT.search(text) is not None
    return {
        "email": list(emails(text)) if "@" in text else [],
        "ip": list(ips(text)) if digits else [],
        "card": list(cards(text)) if digits else [],
        "phone": list(phones(text)) if digits and "+" in text else [],
    }


@dataclass
class Normalised:
    """A text with replacements, each known by its place in the result and in the source."""

    text: str
    places: list[tuple[int, int, int, int]]

    def source(self, start: int, end: int) -> Span:
        """The source characters behind text[start:end]."""
        return self._at(start)[0], self._at(end - 1)[1]

    def _at(self, i: int) -> Span:
        k = bisect_right(self.places, (i, len(self.text) + 1)) - 1
        if k < 0:
            return i, i + 1
        start, end, source_start, source_end = self.places[k]
        if i < end:
            return source_start, source_end
        return source_end + i - end, source_end + i - end + 1


def rewrite(text: str, edits: Iterator[tuple[int, int, str]]) -> Normalised:
    """Apply (start, end, new text) edits given in order."""
    parts, places, done, size = [], [], 0, 0
    for start, end, new in edits:
        parts += [text[done:start], new]
        size += start - done
        places.append((size, size + len(new), start, end))
        size += len(new)
        done = end
    return Normalised("".join([*parts, text[done:]]), places)


def plain_characters(text: str) -> Iterator[tuple[int, int, str]]:
    """Look-alikes to ASCII; invisible characters away."""
    for m in NOT_ASCII.finditer(text):
        char = m[0]
        new = "" if char in INVISIBLE else LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        if new != char and new.isascii() and len(new) <= 1:
            yield m.start(), m.end(), new


def plain_words(text: str) -> Iterator[tuple[int, int, str]]:
    """Written out signs and digits to the characters they stand for."""
    for m in DISGUISE.finditer(text):
        new = {"at": "@", "dot": ".", "plus": "+"}.get(m.lastgroup) or DIGIT_OF.get(m[0].lower())
        if new:
            yield m.start(), m.end(), new


def find_spans(text: str) -> tuple[dict[str, list[Span]], dict[str, list[Span]]]:
    """Plain spans of each kind, and these together with the disguised ones, in order of start."""
    plain = plain_spans(text)
    found = {kind: set(spans) for kind, spans in plain.items()}
    if DIGIT.search(text):
        found["card"].update(cards(text, CARD_SHAPE))
        found["phone"].update(phones(text, PHONE_SHAPE))
    letters = rewrite(text, plain_characters(text)) if not text.isascii() else Normalised(text, [])
    written_out = rewrite(letters.text, plain_words(letters.text))
    for copy in (x for x in (letters, written_out) if x.places):
        more = plain_spans(copy.text)
        for kind, spans in more.items():
            for start, end in spans:
                span = copy.source(start, end)
                if copy is not letters:
                    span = letters.source(*span)
                found[kind].add(span)
    every = {}
    for kind, spans in found.items():
        base = plain[kind]
        inside = lambda s: any(b[0] <= s[0] and s[1] <= b[1] and b != s for b in base)
        every[kind] = sorted(s for s in spans if not inside(s))
    return plain, every


def listed(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in spans[kind])


def redacted(text: str) -> str:
    """The text with every identifier replaced by its kind, such as [EMAIL]; overlapping ones become one."""
    spans = sorted((start, end, kind) for kind, each in find_spans(text)[1].items() for start, end in each)
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def redact(text: Column) -> Column:
    """Column function of `redacted`; null stays null."""

    @F.pandas_udf("string")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return apply(text)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in each whole text: `doc_id`, counts of plain identifiers, their digest, and all spans.

    `n_email`, `n_ip`, `n_card` and `n_phone` count plain identifiers.
    `spans` lists all of them, disguised ones included, as kind:start:end in
    code points, ends exclusive; `base_sha256` is the SHA-256 of such a list
    of the plain ones.  A null text has none.  Other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in words.slices(batch, "text"):
                rows = []
                for text in some["text"].to_pylist():
                    plain, every = find_spans(text or "")
                    rows.append((*(len(plain[k]) for k in KINDS), hashlib.sha256(listed(plain).encode()).hexdigest(), listed(every)))
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64()] * 4 + [pa.string()] * 2, strict=True)]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *columns], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    key = documents.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, {counts}, base_sha256 string, spans string")
