"""PII recognizers: a regex finds candidate spans, a validator confirms them, and context words adjust their scores."""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
SUPPORT, DOUBT = 0.35, 0.3

# Context words suggesting that a number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "article build checksum commit invoice isbn order part reference serial sku tracking version".split()
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII.

    ``hint`` is an RE2 prefilter that must match every text containing a match; it lets most texts skip the slower
    ``pattern``. ``adjoining`` is tried first at the end of the previous match, where the lookbehind in ``pattern``
    would reject an adjacent match. ``score`` is the base confidence of a validated span. If ``certain`` is set,
    validated spans are reported regardless of their final score.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False
    adjoining: str | None = None

    def spans(self, text: str) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, score) for the leftmost non-overlapping matches. Invalid matches are not retried."""
        search = re.compile(self.pattern).search
        match_adjacent = re.compile(self.adjoining or self.pattern).match
        end = 0
        while match := match_adjacent(text, end) or search(text, end):
            start, end = match.span()
            if self.confirm(match[0]):
                yield start, end, self._score(text, start, end)

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
        words = set(_WORD_PATTERN.findall(context_text.lower()))
        has_positive = not words.isdisjoint(self.context.split())
        has_negative = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(max(self.score + SUPPORT * has_positive - DOUBT * has_negative, 0), 1),
            2,
        )


def _extract_digits(text: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", text)


def is_card_number(text: str) -> bool:
    """Check that the text has 12 to 19 digits with a valid Luhn checksum."""
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_iban(text: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_french_insurance_number(text: str) -> bool:
    """Validate the mod-97 check digits that follow the first 13 digits of a French NIR."""
    digits = _extract_digits(text)
    return 97 - int(digits[:13]) % 97 == int(digits[13:])


def is_spanish_identity_number(text: str) -> bool:
    """Validate the mod-23 check letter that follows the eight digits of a Spanish DNI."""
    return "TRWAGMYFPDXBNJZSQVHLCKE"[int(_extract_digits(text)) % 23] == text[-1]


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial of a US SSN are all issuable values."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_ipv4(text: str) -> bool:
    """Check that each octet is at most 255, allowing any number of leading zeros."""
    return all(
        (len(octet), octet) <= (3, "255")
        for octet in (octet.lstrip("0") for octet in text.split("."))
    )


def is_ipv6(text: str) -> bool:
    """Check that the text is a valid IPv6 address with at least three explicit groups."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone_number(text: str) -> bool:
    """Check that the text has the 9 to 15 digits of a full phone number."""
    return 9 <= len(_extract_digits(text)) <= 15


def looks_random(text: str) -> bool:
    """Check that the text mixes digits and non-digits, with at least three bits of entropy per character."""
    entropy = -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )
    return entropy >= 3 and 0 < len(_extract_digits(text)) < len(text)


_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_CARD_CONTEXT_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
)
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono tél téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip login server"

# Lookbehinds and possessive quantifiers keep every search linear in the length of the text.
RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}",
        bool,
        0.9,
        "contact email mail",
        True,
        _EMAIL_PATTERN,
    ),
    Recognizer(
        "ip",
        r"\d\.\d+\.\d",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        is_ipv4,
        0.6,
        _IP_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "card",
        r"\d([ -]?\d){11}",
        r"[0-9](?:[ -]?[0-9])++",
        is_card_number,
        0.65,
        _CARD_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "phone",
        r"\+\d",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        0.65,
        _PHONE_CONTEXT_WORDS,
        True,
    ),
    Recognizer(
        "iban",
        r"[A-Z]{2}\d\d",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        is_iban,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "card_among_digits",
        r"\d([ -]?\d){16}",
        r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        is_card_number,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"\d{3}[ .-]\d{4}|0\d+[ ./-]\d",
        r"(?<![\w+])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})\b",
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_social_security",
        r"\d-\d\d-\d",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        is_social_security_number,
        0.5,
        "security social ssn",
    ),
    Recognizer(
        "fr_social_security",
        r"\d( ?\d){14}",
        r"\b[12]( ?)[0-9]{2}\1[01][0-9]\1[0-9]{2}\1[0-9]{3}\1[0-9]{3} ?[0-9]{2}\b",
        is_french_insurance_number,
        0.6,
        "insee nir sociale sécurité",
    ),
    Recognizer(
        "es_identity",
        r"\d{8}-?[A-Z]",
        r"\b[0-9]{8}-?[A-Z]\b",
        is_spanish_identity_number,
        0.5,
        "dni nif",
    ),
    Recognizer(
        "ipv6",
        r":[[:xdigit:]]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "credential",
        r"\d[\w/+-]{9}|[\w/+-]{9}\d",
        r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
        looks_random,
        0.2,
        "apikey bearer key passwd password secret token",
    ),
)
