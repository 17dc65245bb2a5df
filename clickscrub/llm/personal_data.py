"""Find and mask personal data: patterns propose, checksums confirm, nearby words adjust the score.

Email addresses, IP addresses, payment cards and international phone numbers
are taken whenever their form and checksum are right.  Weaker forms start with
a lower score and need a checksum or a telling word nearby: bank accounts
(IBAN, mod 97), national ids and phone numbers without a country code.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
# A match never begins within a row of digits, so looking back changes nothing but the time on long rows.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


# Countries by the length of their account numbers (IBAN), without spaces.
_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
ACCOUNT_LENGTHS = {country: length for length, countries in _COUNTRIES.items() for country in countries.split()}
MIN_ACCOUNT_LENGTH = 12


def account_end(candidate: str) -> int:
    """Where the account at the start of ``candidate`` ends, 0 if there is none.

    Words after an account can look like more of it.  So it ends where its
    country's accounts do or, for other countries, after the last word with
    which the checksum is right.
    """
    wanted = ACCOUNT_LENGTHS.get(candidate[:2])
    while (length := len(candidate.replace(" ", ""))) >= (wanted or MIN_ACCOUNT_LENGTH):
        if wanted in (None, length) and passes_mod97(candidate):
            return len(candidate)
        candidate = candidate.rpartition(" ")[0]
    return 0


def emails(text: str) -> Iterator[Span]:
    """Leftmost non-overlapping addresses, found from each @ outwards so that long rows of letters cost no more."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def ip_addresses(text: str) -> Iterator[Span]:
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            yield found.span()


def cards(text: str) -> Iterator[Span]:
    for found in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", found[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield found.span()


def phones(text: str) -> Iterator[Span]:
    for found in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGITS.sub("", found[0])) <= 15:
            yield found.span()


# Kinds that count by their form alone, in the order of reports.
BASE_KINDS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": emails,
    "ip": ip_addresses,
    "card": cards,
    "phone": phones,
}


class ScoredKind(NamedTuple):
    """A weaker form: its score, a checksum that tells where a match ends (0: nowhere), and the words nearby that add to it."""

    name: str
    pattern: re.Pattern
    score: float
    checksum: Callable[[str], int] | None
    context: re.Pattern


SCORED_KINDS = (
    ScoredKind(
        "iban",
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
        0.2,
        account_end,
        re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.IGNORECASE),
    ),
    ScoredKind(
        "national_id",
        re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"),
        0.3,
        None,
        re.compile(r"\b(?:ssn|social security|tax id|national id)\b", re.IGNORECASE),
    ),
    ScoredKind(
        "local_phone",
        re.compile(r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
        0.3,
        None,
        re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b", re.IGNORECASE),
    ),
)
CHECKSUM_SCORE = 0.5
CONTEXT_SCORE = 0.4
CONTEXT_CHARACTERS = 40
MIN_SCORE = 0.6


def scored_spans(text: str, kind: ScoredKind) -> Iterator[Span]:
    at = 0
    while found := kind.pattern.search(text, at):
        start, end = found.span()
        if kind.checksum:
            end = start + kind.checksum(found[0])
        # A refused match may hide one that begins within it.
        at = max(end, start + 1)
        if end == start:
            continue
        nearby = text[max(0, start - CONTEXT_CHARACTERS) : start] + " " + text[end : end + CONTEXT_CHARACTERS]
        score = kind.score + CHECKSUM_SCORE * bool(kind.checksum) + CONTEXT_SCORE * bool(kind.context.search(nearby))
        if score >= MIN_SCORE:
            yield start, end


def find_spans(text: str) -> dict[str, list[Span]]:
    """All personal data in a text by kind; spans of different kinds may overlap."""
    found = {"email": list(emails(text))}
    digits = _DIGIT.search(text) is not None
    for name, finder in BASE_KINDS.items():
        if name != "email":
            found[name] = list(finder(text)) if digits else []
    taken = sorted(span for spans in found.values() for span in spans)
    starts = [start for start, _ in taken]
    # How far the spans up to each one reach; the first 0 stands for none.
    reach = [0, *accumulate((end for _, end in taken), max)]
    for kind in SCORED_KINDS if digits else ():
        found[kind.name] = [
            (start, end) for start, end in scored_spans(text, kind) if reach[bisect_left(starts, end)] <= start
        ]
    return found


def mask(text: str) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    spans = sorted((start, end, kind) for kind, found in find_spans(text).items() for start, end in found)
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if spans else text


def _written(found: dict[str, list[Span]], kinds: Iterable[str]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in found.get(kind, ()))


def report_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every row of ``docs`` holds personal data.

    Returns ``doc_id``, a count for each base kind, ``base_sha256`` and
    ``spans``.  A span is written ``kind:start:end`` in characters, end
    exclusive; spans are ordered by kind, then start, and joined by commas.
    ``base_sha256`` is the digest of that text for the base kinds alone.  Null
    and empty texts hold none.
    """
    kinds = [*BASE_KINDS, *(kind.name for kind in SCORED_KINDS)]

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "") for text in batch.column(1)]
            digests = [hashlib.sha256(_written(spans, BASE_KINDS).encode()).hexdigest() for spans in found]
            counts = [pa.array([len(spans[kind]) for spans in found], pa.int64()) for kind in BASE_KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(digests), pa.array([_written(spans, kinds) for spans in found])],
                names=["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
            )

    chosen = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    return chosen.mapInArrow(report, f"doc_id bigint, {counts}, base_sha256 string, spans string")


def mask_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data masked in ``text_col``; null stays null, other columns are untouched."""
    place = docs.columns.index(text_col)

    def masked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if text is None else mask(text) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(masked, docs.schema)
