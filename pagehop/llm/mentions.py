"""Detect known PII formats and other candidate identifiers in a single text.

Each regex consumes a non-matching run instead of retrying inside it, so scans take linear time.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# In each pattern, group 1 is captured if and only if the full format matches.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP_ADDRESS = re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"([0-9](?:[ -]?[0-9])+)")
PHONE = re.compile(r"(\+[0-9][ ().0-9-]+[0-9])")

DIGIT_OR_AT = re.compile(r"[0-9@]")
NOT_DIGITS = re.compile(r"[^0-9]+")
IDENTIFIER_CANDIDATE = re.compile(r"(?<![\w.@/-])(?=[\w.@/-]*?[0-9@])[\w.@/-]+")
CONTEXT_WORD = re.compile(r"[^\W\d]+")

# A candidate identifier needs a length in this range and either an @ or the minimum digit count.
IDENTIFIER_LENGTHS = range(6, 65)
MIN_IDENTIFIER_DIGITS = 3

# Size of the context window on each side of a mention, in characters.
CONTEXT_CHARS = 48


class Mention(NamedTuple):
    """A text span and its context patterns. ``kind`` is ``None`` for an unclassified candidate."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def _extract_digits(value: str) -> str:
    return NOT_DIGITS.sub("", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


FORMATS = {
    "email": (EMAIL, bool),
    "ip": (IP_ADDRESS, _is_ip_address),
    "card": (CARD, _is_card_number),
    "phone": (PHONE, lambda value: 9 <= len(_extract_digits(value)) <= 15),
}


def find_mentions(text: str) -> list[Mention]:
    """Return valid ``FORMATS`` matches by kind and start, then candidates not overlapping them."""
    if not DIGIT_OR_AT.search(text):
        return []
    pii_mentions = [
        _build_mention(text, kind, *match.span())
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in pattern.finditer(text)
        if match.lastindex and is_valid(match[0])
    ]
    pii_mask = bytearray(len(text))
    for _, start, end, *_ in pii_mentions:
        pii_mask[start:end] = b"\1" * (end - start)
    candidates = (
        span for span in _find_candidate_spans(text) if not any(pii_mask[slice(*span)])
    )
    return pii_mentions + [_build_mention(text, None, *span) for span in candidates]


def _find_candidate_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in IDENTIFIER_CANDIDATE.finditer(text):
        value = match[0].strip("./-")
        is_identifier_like = (
            "@" in value or len(_extract_digits(value)) >= MIN_IDENTIFIER_DIGITS
        )
        if is_identifier_like and len(value) in IDENTIFIER_LENGTHS:
            start = match.end() - len(match[0].lstrip("./-"))
            yield start, start + len(value)


def _build_mention(text: str, kind: str | None, start: int, end: int) -> Mention:
    """Build a mention with its context patterns.

    The patterns use the previous word, the previous two words, and one word on each side.
    """
    before = CONTEXT_WORD.findall(text[max(0, start - CONTEXT_CHARS) : start].lower())
    after = CONTEXT_WORD.findall(text[end : end + CONTEXT_CHARS].lower())
    contexts = [(before[-1:], []), (before[-2:], []), (before[-1:], after[:1])]
    patterns = {
        " ".join([*left, "*", *right]) for left, right in contexts if left or right
    }
    return Mention(kind, start, end, text[start:end].lower(), sorted(patterns))
