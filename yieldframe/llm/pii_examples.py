"""Synthetic annotated documents, generated from sentence templates, for training the default PII tagger.

All names, numbers and secrets are random. Names, places and ordinary words are built from the
same syllables, so the tagger has to learn context rather than spelling.
"""

from __future__ import annotations

import random
import re
import string

from yieldframe.llm.pii_graph import GIVEN_NAMES, PLACE_PREFIXES, TITLES
from yieldframe.llm.pii_patterns import Span
from yieldframe.llm.text import STOP_WORDS

_SLOT_KINDS = {
    **dict.fromkeys(("full", "familiar", "last", "mailbox"), "name"),
    **dict.fromkeys(("phone", "id"), "number"),
    **dict.fromkeys(("key", "password"), "secret"),
}

# Per topic: templates that introduce PII with a context cue, and templates that repeat it without one.
_TOPIC_TEMPLATES = (
    (
        "{title} {last} {words}. | {Words} {title} {last} {words}. | {Words} {title} {full}. | My name is {full}. | "
        "Dear {full}, | Dear {title} {last}, | Written by {full}. | Author: {full} | Name: {full} | "
        "Kind regards,\n{full} | Sincerely, {full} | {Words}, said {full}. | Please contact {full} {words}. | "
        "Mein Name ist {full}. | Je m'appelle {full}. | Me llamo {full}. | {Words} {title} {last}, {words}. | "
        "{Words} {mailbox} {words}.\n{Words} {last} {words}. | {Words} {mailbox}. | {familiar} {words}. | "
        "{mailbox} {words}.\n{last} {words}. | {Words} <{mailbox}>. {last} {words}. | Email: {mailbox} | {mailbox} | "
        "{Words} {familiar} {words}. | {Word} {familiar} {words}. | {Words} {title} {last}. | {Words} {title} {last}",
        "{last} {words}. | {Words} {last} {words}. | {Words} {last}. | {Words}, {last}, {words}. | {Words} {full}.",
    ),
    (
        "Call {phone} {words}. | Phone: {phone} | Tel. {phone} | Tel: {phone} | Mobile: {phone} | Fax: {phone} | "
        "Telefon: {phone} | Téléphone: {phone} | Teléfono: {phone} | {Words} call me at {phone}.",
        "{Words} {phone} {words}. | {Words} {phone}.",
    ),
    (
        "SSN: {id} | Passport number {id} {words}. | Account number: {id} | Customer ID: {id} | {Words} SSN is {id}.",
        "{Words} {id} {words}. | {Words} {id}.",
    ),
    (
        'token = "{key}" | {Words} token = "{key}" {words}. | api_key = "{key}" | secret: {key} | API_KEY={key} | '
        'Authorization: Bearer {key} | "token": "{key}" | {Words} key is {key}.',
        "{Words} {key} {words}.",
    ),
    (
        'password: {password} | password = "{password}" | {Words} password is {password}. | Passwort: {password}',
        "{Words} {password} {words}.",
    ),
)
# Negative examples: capitalised words, numbers and codes that are not PII.
_NEGATIVE_TEMPLATES = (
    "{place} {words}. | {Words} {place} {words}. | {Words} {place}. | {Words}, {place}, {words}. | {Words} {Word}. | "
    "{Words} {Word} {place}. | {Words} the {Word} {Word} {Word}, {words}. | {Word} {Word} {Word} | {Word}. {Word}. | "
    "{place}. {place}. {place}. | {Word} {place}. | {WORDS}!! {WORDS} | {Word}: {Words}. | Dear {Word} Team, | "
    "{Words} {landmark} {words}. | {landmark} {Word} {words}. | {Words} the {landmark} {Word}. | "
    "{Words} {figure} {words}. | {Words} {figure}. | {Word} {figure}, {words}. | {Words} {code} {words}. | "
    "commit {code} | sha256: {code} | Order {figure} {words}. | {Words} {address} {words}. | {Word} | {Word}, {words}."
)
# Format placeholders: # is a digit, ? an uppercase letter, % a hex digit and * any letter or digit.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "?": string.ascii_uppercase,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_VALUE_FORMATS = {
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###-####",
        "### ### ####",
        "0### #######",
        "0# ## ## ## ##",
    ),
    "id": ("###-##-####", "#########", "??#######", "########"),
    "key": (
        "#a" + "%" * 38,
        "#b" + "%" * 30,
        "#?x" + "*" * 29,
        "??#?#??##?#?##??#?##??#?",
    ),
    "password": ("?x#*******", "q#%%%%%%", "?wert##"),
    "figure": (
        "#",
        "##",
        "###",
        "19##",
        "20##",
        "#.#",
        "##.##",
        "#,###",
        "20##-##-##",
        "19##-20##",
        "#" * 8,
        "#" * 16,
    ),
    "code": ("#c" + "%" * 38, "#d%%%%%", "?##", "#?x" + "*" * 8),
    "address": (
        "##.###.##.#",
        "info.##@example.com",
        "+## ### ###-####",
        "+1 (###) ###-####",
    ),
}


class _DocumentGenerator:
    """Generates one document, reusing the same value for every occurrence of a PII slot."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._stop_words = sorted(STOP_WORDS)
        given_name = self._random.choice(GIVEN_NAMES)
        last_name = self._word(2).title()
        first_name = self._random.choice([given_name, self._word(2).title()])
        self._values = {
            slot: self._code(slot) for slot in ("phone", "id", "key", "password")
        }
        self._values |= {
            "full": f"{first_name} {last_name}",
            "last": last_name,
            "place": self._word(2).title(),
        }
        self._values |= {
            "mailbox": f"{self._word(2)}.{last_name.lower()}@example.org",
            "familiar": f"{given_name} {last_name}",
        }

    def _word(self, min_syllables: int = 1) -> str:
        choice = self._random.choice
        n_syllables = self._random.randint(min_syllables, 3)
        return "".join(
            choice("bdfghklmnprtvw") + choice("aeiou") + choice(["", "n", "r", "l"])
            for _ in range(n_syllables)
        )

    def _words(self, n_words: int) -> str:
        choice = self._random.choice
        return " ".join(
            choice(self._stop_words) if choice((True, False)) else self._word()
            for _ in range(n_words)
        )

    def _code(self, slot: str) -> str:
        return "".join(
            self._random.choice(_PLACEHOLDER_ALPHABETS.get(char, char))
            for char in self._random.choice(_VALUE_FORMATS[slot])
        )

    def _fill(self, slot: str) -> str:
        if slot in self._values:
            return self._values[slot]
        if slot in _VALUE_FORMATS:
            return self._code(slot)
        if slot == "landmark":
            return f"{self._random.choice(PLACE_PREFIXES)} {self._random.choice(GIVEN_NAMES)}"
        if slot == "title":
            return self._random.choice(TITLES) + self._random.choice(("", "."))
        words = self._words(1 if slot == "Word" else self._random.randint(2, 6))
        return (
            words.upper()
            if slot.isupper()
            else words.capitalize() if slot.istitle() else words
        )

    def _some(self, templates: str, min_count: int, max_count: int) -> list[str]:
        return self._random.choices(
            templates.split(" | "), k=self._random.randint(min_count, max_count)
        )

    def document(self) -> tuple[str, list[Span]]:
        sentences = self._some(_NEGATIVE_TEMPLATES, 2, 10) + self._some(
            "{Words}. | {Words}, {words}.", 1, 6
        )
        for cue_templates, repeat_templates in self._random.choices(
            _TOPIC_TEMPLATES, (6, 2, 1, 2, 1), k=self._random.randint(0, 4)
        ):
            sentences += self._some(cue_templates, 1, 1) + self._some(
                repeat_templates, 0, self._random.choice((0, 1, 2, 6))
            )
        self._random.shuffle(sentences)
        template = "".join(
            line + (self._random.choice("  \n") if line.endswith(".") else "\n")
            for line in sentences
        )
        text, spans = "", []
        for i, part in enumerate(re.split(r"[{}]", template)):
            value = self._fill(part) if i % 2 else part
            if i % 2 and part in _SLOT_KINDS:
                spans.append((_SLOT_KINDS[part], len(text), len(text) + len(value)))
            text += value
        return text.upper() if self._random.random() < 0.1 else text, spans


def generate_examples(n_documents: int = 1500) -> list[tuple[str, list[Span]]]:
    """Texts with their spans of personal data; the same ones on every call."""
    return [_DocumentGenerator(seed).document() for seed in range(n_documents)]
