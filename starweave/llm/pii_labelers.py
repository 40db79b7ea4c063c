"""Labeling functions for weak supervision: heuristics that vote on whether a span is PII.

For each PII kind, pattern labelers validate the format or checksum, gazetteer labelers look up
parts of the value, and context labelers inspect the surrounding text. A vote is True, False, or
None to abstain. All labelers are treated as noisy; `label_model` estimates their reliability.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable
from typing import NamedTuple

from starweave.llm import pii_lexicon as lexicon
from starweave.llm.pii_candidates import Span, extract_digits, passes_luhn

# Maximum size of the context window on each side of a span, in words and in characters.
_CONTEXT_WORDS, _CONTEXT_CHARACTERS = 3, 40

_LETTERS = re.compile(r"[^\W\d_]+")

# International, North American, French and German phone number formats.
_PHONE_FORMATS = r"[+(].*|\d{3}([ .-])\d{3}\1\d{4}|0\d([ .]\d\d){4}|0\d{2,4}[ /][\d ]+"


class Mention(NamedTuple):
    """A candidate's value and surrounding context, as raw text and as lowercase words."""

    value: str
    words: list[str]
    before: str
    after: str
    words_before: list[str]
    words_after: list[str]


class Labeler(NamedTuple):
    """A labeling function with prior estimates of its sensitivity and specificity.

    Anchor labelers get a strong prior because they define what counts as PII.
    """

    vote: Callable[[Mention], bool | None]
    sensitivity: float
    specificity: float
    is_anchor: bool = False


def extract_mention(text: str, span: Span) -> Mention:
    """Extract a span's text and context window as input for the labelers."""
    before = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    value = text[span.start : span.end]
    after = text[span.end : span.end + _CONTEXT_CHARACTERS]
    words, words_before, words_after = (
        _LETTERS.findall(part.lower()) for part in (value, before, after)
    )
    return Mention(
        value,
        words,
        before,
        after,
        words_before[-_CONTEXT_WORDS:],
        words_after[:_CONTEXT_WORDS],
    )


def _regex_matcher(pattern: str) -> Callable[[Mention], bool]:
    compiled = re.compile(pattern)
    return lambda mention: bool(compiled.fullmatch(mention.value))


def _resolve_vote(is_positive: object, is_negative: object) -> bool | None:
    return None if bool(is_positive) == bool(is_negative) else bool(is_positive)


def _context_labelers(kind: str) -> dict[str, Labeler]:
    cues = frozenset(lexicon.CUES[kind].lower().split())

    def vote_by_nearest_cue(mention: Mention) -> bool | None:
        votes = (
            _resolve_vote(w in cues, w in lexicon.IMPERSONAL_CUES)
            for w in mention.words_before[::-1]
        )
        return next((vote for vote in votes if vote is not None), None)

    def is_standalone(mention: Mention) -> bool:
        prefix_match = re.search(r"(\w|\d[.,/-]|[$€£#/])\Z", mention.before[-2:])
        return not (prefix_match or re.match(r"\w|[.,/-]\d", mention.after))

    return {
        "context: cue words": Labeler(vote_by_nearest_cue, 0.99, 0.98, is_anchor=True),
        "context: stands alone": Labeler(is_standalone, 0.98, 0.3),
    }


def _has_known_tld(mention: Mention) -> bool | None:
    tld = mention.words[-1] if mention.value[-1].isalpha() and mention.words else ""
    is_invalid = not tld or tld in lexicon.FILE_EXTENSIONS
    return _resolve_vote(tld in lexicon.TOP_LEVEL_DOMAINS, is_invalid)


def _is_personal_mailbox(mention: Mention) -> bool:
    return (
        re.split(r"[@ \[(]", mention.value.lower(), maxsplit=1)[0]
        not in lexicon.ROLE_MAILBOXES
    )


def _parse_ip_address(
    mention: Mention,
) -> ipaddress.IPv4Address | ipaddress.IPv6Address | None:
    try:
        return ipaddress.ip_address(mention.value)
    except ValueError:
        return None


def _is_personal_ip(mention: Mention) -> bool | None:
    address = _parse_ip_address(mention)
    return (
        address and address.is_global and mention.value not in lexicon.PUBLIC_RESOLVERS
    )


def _has_calling_code(mention: Mention) -> bool | None:
    if mention.value.startswith(("+", "00")):
        return (
            extract_digits(mention.value)
            .removeprefix("00")
            .startswith(lexicon.CALLING_CODES)
        )
    return None


def _check_phone_length(mention: Mention) -> bool | None:
    return None if 9 <= len(extract_digits(mention.value)) <= 15 else False


def _follows_title(mention: Mention) -> bool | None:
    return "".join(mention.words_before[-1:]).title() in lexicon.TITLES or None


def _has_given_name(mention: Mention) -> bool | None:
    return mention.words[0] in lexicon.GIVEN_NAMES or (
        False if mention.words[1:] else None
    )


def _has_varied_digits(mention: Mention) -> bool:
    digits = extract_digits(mention.value)
    return len(set(digits)) > 1 and digits not in "01234567890123456789"


def _has_iban_check_digits(mention: Mention) -> bool:
    iban = mention.value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _has_iban_length(mention: Mention) -> bool | None:
    expected_length = lexicon.IBAN_LENGTHS.get(mention.value[:2])
    return expected_length and expected_length == len(mention.value.replace(" ", ""))


_VARIED_DIGITS_LABELERS = {
    "pattern: varied digits": Labeler(_has_varied_digits, 0.999, 0.2)
}
_KIND_SPECIFIC_LABELERS = {
    "email": {
        "pattern: mailbox form": Labeler(
            _regex_matcher(r"(?!.*\.\.)\w[\w.%+-]{0,63}[@ \[(].+"), 0.97, 0.4
        ),
        "gazetteer: top-level domain": Labeler(_has_known_tld, 0.99, 0.85),
        "gazetteer: personal mailbox": Labeler(_is_personal_mailbox, 0.99, 0.4),
    },
    "ip": {
        "pattern: valid address": Labeler(
            lambda m: _parse_ip_address(m) is not None, 0.99, 0.7
        ),
        "gazetteer: public range": Labeler(_is_personal_ip, 0.85, 0.6),
    },
    "card": {
        "pattern: check digit": Labeler(
            lambda m: passes_luhn(extract_digits(m.value)), 0.98, 0.9
        ),
        "pattern: grouped digits": Labeler(lambda m: not m.value.isdigit(), 0.65, 0.95),
        "gazetteer: card network": Labeler(
            lambda m: extract_digits(m.value).startswith(lexicon.CARD_PREFIXES),
            0.98,
            0.7,
        ),
        **_VARIED_DIGITS_LABELERS,
    },
    "phone": {
        "pattern: length": Labeler(_check_phone_length, 0.99, 0.9),
        "pattern: dialling layout": Labeler(
            _regex_matcher(_PHONE_FORMATS), 0.8, 0.85, is_anchor=True
        ),
        "gazetteer: calling code": Labeler(_has_calling_code, 0.95, 0.6),
        **_VARIED_DIGITS_LABELERS,
    },
    "ssn": {
        "pattern: dashes": Labeler(lambda m: "-" in m.value, 0.85, 0.97),
        "gazetteer: issued range": Labeler(
            _regex_matcher(r"(?!000|666|9)\d{3}-?(?!00)\d\d-?(?!0000)\d{4}"), 0.999, 0.2
        ),
        **_VARIED_DIGITS_LABELERS,
    },
    "iban": {
        "pattern: check digits": Labeler(_has_iban_check_digits, 0.98, 0.99),
        "gazetteer: country length": Labeler(_has_iban_length, 0.98, 0.8),
    },
    "name": {
        "pattern: up to three words": Labeler(lambda m: len(m.words) <= 3, 0.97, 0.2),
        "context: title": Labeler(_follows_title, 0.99, 0.99, is_anchor=True),
        "gazetteer: given name": Labeler(_has_given_name, 0.65, 0.99, is_anchor=True),
        "gazetteer: family name": Labeler(
            lambda m: m.words[-1] in lexicon.FAMILY_NAMES, 0.5, 0.98
        ),
        "gazetteer: no place or firm": Labeler(
            lambda m: lexicon.IMPERSONAL_WORDS.isdisjoint(m.words), 0.995, 0.4
        ),
    },
}

# All labelers, keyed by PII kind and then by labeler name.
LABELERS = {
    kind: labelers | _context_labelers(kind)
    for kind, labelers in _KIND_SPECIFIC_LABELERS.items()
}
