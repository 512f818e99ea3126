"""Regex-based PII detection: email and IPv4 addresses, card numbers and international phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points and an exclusive end.
Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
# The lookbehind does not change the matches; it avoids retrying at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each @, which takes linear time even on one very long word."""
    last_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(last_end, text.rfind("@", 0, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_end = domain.end()
            yield "email", start, last_end


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match)
    if not 16 <= len(digits) <= 19:
        return False
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= len(_NOT_DIGIT.sub("", match)) <= 15


def find_base_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, ordered by kind and then start."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans
