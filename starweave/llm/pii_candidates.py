"""Regex-based detection of candidate PII spans. Every search is linear in the text length.

`find_plain_spans` yields definite matches. Matches from `find_loose_spans` need a classifier.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from starweave.llm.pii_lexicon import CUES, GIVEN_NAMES, TITLES

PLAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PLAIN_KINDS, "ssn", "iban", "name")

_MAILBOX_LETTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r"[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++", re.I
)

# Prefilter: all numeric matches fall within these runs, so the number patterns can skip the rest.
_NUMERIC_RUN = re.compile(r"[0-9+(][0-9 ().+/-]{6,}+")
_PLAIN_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_NUMBERS = {
    kind: re.compile(rf"(?<![0-9])(?:{pattern})(?![0-9])")
    for kind, pattern in {
        "card": r"\d{13,19}|\d{4}([ .-])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}",
        "phone": r"(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}|[+0]\d{1,4}(?:[ ./-]\d{2,8}){1,4}",
        "ssn": r"\d{3}-\d{2}-\d{4}|\d{9}",
    }.items()
}
_IPV6 = re.compile(
    r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,6}:[0-9A-Fa-f]{1,4}(?![\w:])"
)
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
)

_CAPITALISED = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++\b"
_AFTER_TITLE = "|".join(f"(?<={title})" for title in TITLES)
_CAPITALISED_RUN = re.compile(
    rf"{_CAPITALISED}(?:(?:[ -]|(?:{_AFTER_TITLE})\. ){_CAPITALISED})++"
)
_WORD = re.compile(r"\w+")
_NAME_CUES = frozenset(CUES["name"].lower().split())


class Span(NamedTuple):
    """A PII kind and its code point offsets in the text; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_plain_spans(text: str) -> Iterator[Span]:
    """Find email addresses, IPv4 addresses, valid card numbers and international phone numbers.

    Yields the leftmost non-overlapping matches for each kind. A match that fails validation is
    dropped without retrying a shorter one.
    """
    yield from _find_email_spans(text, _DOMAIN)
    for span in _find_number_spans(text, _PLAIN_NUMBERS):
        if _PLAIN_VALIDATORS[span.kind](text[span.start : span.end]):
            yield span


def find_loose_spans(text: str) -> Iterator[Span]:
    """Find obfuscated emails, IPv6 addresses, other number formats, IBANs and possible names."""
    yield from _find_email_spans(text, _SPELLED_DOMAIN, gap=" ")
    yield from _find_number_spans(text, _LOOSE_NUMBERS)
    if text.count(":") >= 3:
        yield from (Span("ip", *match.span()) for match in _IPV6.finditer(text))
    yield from (Span("iban", *match.span()) for match in _IBAN.finditer(text))
    for run in _CAPITALISED_RUN.finditer(text):
        # A run's first word may just be the start of a sentence. Single-word names need a title.
        words = [
            (word[0].lower(), word.start())
            for word in _WORD.finditer(text, *run.span())
        ]
        starts = [offset for word, offset in words if word in GIVEN_NAMES]
        starts = starts or [offset for word, offset in words if word not in _NAME_CUES]
        if starts and (starts[0] < words[-1][1] or words[-2][0].title() in TITLES):
            yield Span("name", starts[0], run.end())


def extract_digits(value: str) -> str:
    """Remove all characters except ASCII digits."""
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used for card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


_PLAIN_VALIDATORS = {
    "ip": lambda value: all(map(_is_octet, value.split("."))),
    "card": lambda value: 16 <= len(digits := extract_digits(value)) <= 19
    and passes_luhn(digits),
    "phone": lambda value: 8 <= len(extract_digits(value)) <= 15,
}


def _find_number_spans(text: str, patterns: dict[str, re.Pattern]) -> Iterator[Span]:
    for run in _NUMERIC_RUN.finditer(text):
        for kind, pattern in patterns.items():
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, *run.span())
            )


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, gap: str = ""
) -> Iterator[Span]:
    """Match each domain, then scan back for its local part; a forward scan would be quadratic."""
    cursor = 0
    for domain in domain_pattern.finditer(text):
        prefix = text[cursor : domain.start()].removesuffix(gap)
        local_part_start = len(prefix.rstrip(_MAILBOX_LETTERS))
        if local_part_start < len(prefix):
            yield Span("email", cursor + local_part_start, domain.end())
        cursor = domain.end() if local_part_start < len(prefix) else domain.start() + 1
