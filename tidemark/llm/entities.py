"""Detect personally identifiable information (PII) and credentials in text."""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidemark.llm.person_names import (
    GENDER_BY_GIVEN_NAME,
    GIVEN,
    INTRODUCTION_PHRASES,
    SURNAME_PARTICLES,
    SURNAME,
    HONORIFICS,
)

# Access key prefixes of some widely used services.
KEY_PREFIX = (
    r"AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abps]-|sk-|[sr]k_(?:live|test)_"
)
_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?[:=]"
)
_CREDENTIAL_SCHEME = "(?i:bearer|authorization: basic) "
# Labels that precede a phone number, in several languages.
_PHONE_LABEL = (
    "(?i:call(?: me| us)?(?: at| on)?|fax|mobile|phone"
    "|tel|tél|telefon|teléfono|telephone|téléphone)[ .:]{1,4}"
)
_DATE_PATTERN = r"(?:[0-9]{4}(?:-[0-9]{2}){2}|(?:[0-9]{1,2}[./]){2}[0-9]{4})\b"
# Email addresses may be obfuscated with "[at]" and "[dot]" to evade scrapers.
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r" ?[\[(](?i:dot)[\])] ?"
EMAIL_SEPARATOR = f"[@.]|{_AT}|{_DOT}"

# Street types, which follow the name, form its suffix, or precede it with optional particles.
_ENGLISH_STREET = "Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|St|Street"
STREET_SUFFIX = "allee|gasse|strasse|straße"
_FRENCH_STREET = "avenue|boulevard|rue"
_SPANISH_STREET = "avenida|calle"
_PARTICLE = "de|del|des|du|la|las|los"
STREET_WORD = "|".join(
    [_ENGLISH_STREET, STREET_SUFFIX, _FRENCH_STREET, _SPANISH_STREET, _PARTICLE]
)
_HOUSE_NUMBER = r"\b[1-9][0-9]{0,4}[A-Za-z]?\b"
_PLACE_NAME = r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){0,2}"


class Mention(NamedTuple):
    """A span in code point offsets. Mentions of the same entity share ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    weighted = (
        int(digit) << (position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def deobfuscate_email(address: str) -> str:
    """Replace "[at]" and "[dot]" with "@" and "." in an obfuscated email address."""
    return (
        regex.sub(_DOT, ".", regex.sub(_AT, "@", address))
        if "@" not in address
        else address
    )


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _has_alphanumerics(text: str) -> bool:
    return any(map(str.isalnum, text))


def _is_identifying_ip(text: str) -> bool:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return False
    return not (address.is_unspecified or address.compressed in ("127.0.0.1", "::1"))


@dataclass(frozen=True)
class _RegexDetector:
    """Extracts the last matched group of ``pattern`` from texts that pass the ``cue`` prefilter.

    Digits next to a card or account number can be mistaken for one of its groups, so a match that
    fails validation is retried without its trailing words, and then from a later start position.
    """

    kind: str
    cue: str
    pattern: str
    canonical: Callable[[str], str] = _strip_non_alphanumeric
    is_valid: Callable[[str], bool] = bool

    def find(self, text: str) -> Iterator[Mention]:
        position = 0
        while candidate := regex.search(self.pattern, text, pos=position):
            match = self._longest_valid(candidate)
            position = match.end() if match else candidate.start() + 1
            for start, end in match.spans(match.lastindex or 0) if match else ():
                yield Mention(start, end, self.kind, self.canonical(text[start:end]))

    def _longest_valid(self, match: regex.Match) -> regex.Match | None:
        text, start = match.string, match.start()
        while match and not self.is_valid(self.canonical(match[match.lastindex or 0])):
            last_space = max(start, text.rfind(" ", start, match.end()))
            match = match.re.match(text, start, last_space)
        return match


class _NameDetector:
    """Detects names by title, introduction or known given name, then matches each part anywhere."""

    _introductions = f"(?i:{'|'.join(INTRODUCTION_PHRASES)})"
    _titles = "|".join(HONORIFICS)
    _given = "|".join(name.title() for name in GENDER_BY_GIVEN_NAME)
    _word = (
        rf"(?!(?:{_titles})\b)(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}+(?:-?\p{{Lu}}\p{{Ll}}+)?\b"
    )
    # A middle name or surname, optionally preceded by initials and particles.
    _later = rf"(?: (?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(SURNAME_PARTICLES)}) ){{0,2}}(?P<later>{_word}))"
    _pattern = (
        rf"\b(?:(?P<title>{_titles})\.?(?: (?P<given>{_word}))?|(?P<given>{_given})){_later}{{1,2}}"
        rf"|\b{_introductions} (?P<given>{_word}){_later}{{0,2}}"
    )
    cue = rf"(?:(?:{_titles})\.?|{_given}|{_introductions}) [^a-z]"

    def find(self, text: str) -> Iterator[Mention]:
        kinds: dict[str, str] = {}
        for match in regex.finditer(self._pattern, text, overlapped=True):
            if (given_name := match["given"]) and kinds.get(given_name, GIVEN) == GIVEN:
                kinds[given_name] = GENDER_BY_GIVEN_NAME.get(
                    given_name.lower()
                ) or HONORIFICS.get(match["title"], GIVEN)
            for name in match.captures("later"):
                kinds.setdefault(name, GENDER_BY_GIVEN_NAME.get(name.lower(), SURNAME))
        variants = {variant: name for name in kinds for variant in (name, name.upper())}
        for match in (
            regex.finditer(r"\b\L<names>\b", text, names=list(variants))
            if kinds
            else ()
        ):
            name = variants[match[0]]
            yield Mention(*match.span(), kinds[name], name.lower())


def _street_detector(prefilter: str, pattern: str) -> _RegexDetector:
    return _RegexDetector(
        "street", prefilter, pattern, lambda address: address.lower().replace(",", "")
    )


# Earlier detectors take precedence when mentions overlap. Domain names have at most 127 labels.
_DETECTORS = (
    # Match URL passwords first, since "password@host" would otherwise look like an email address.
    _RegexDetector(
        "secret",
        "@",
        r"://[\w.%+-]*+:(?![$<{])([^\s/?#@\"',]++)@",
        str,
        _has_alphanumerics,
    ),
    _RegexDetector(
        "email",
        "@",
        r"(?<![\w.%+-])[.%+-]*+(\w[\w.%+-]*+@(?:[\w-]++\.){1,126}\p{L}{2,})",
        str.lower,
    ),
    _RegexDetector(
        "email",
        _AT,
        rf"(?<![\w.%+-])\w[\w.%+-]*+{_AT}(?:[\w-]++(?:\.|{_DOT})){{1,126}}\p{{L}}{{2,}}",
        lambda address: deobfuscate_email(address).lower(),
    ),
    # Each line of a private key is a separate mention, to preserve literal and escaped line breaks.
    _RegexDetector(
        "secret",
        "PRIVATE KEY-----",
        r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----"
        r"(?:(?:\s|\\[rn])++([A-Za-z0-9+/]{16,}+|[A-Za-z0-9+/]++(?=(?:[=\s]|\\[rn])*+-----))=*+)+",
        str,
    ),
    _RegexDetector(
        "secret", KEY_PREFIX, rf"\b(?:{KEY_PREFIX})[A-Za-z0-9_-]{{15,}}[A-Za-z0-9]", str
    ),
    # The JWT header only identifies the algorithm, so it is preserved.
    _RegexDetector(
        "secret", "eyJ", r"(?a)(?<![\w-])eyJ[\w-]++\.([\w-]{8,}+\.[\w-]{8,})", str
    ),
    _RegexDetector(
        "secret",
        _CREDENTIAL_SCHEME,
        rf"\b{_CREDENTIAL_SCHEME}(?=\S*[0-9=])([A-Za-z0-9._~+/-]{{11,}}[A-Za-z0-9])",
        str,
    ),
    _RegexDetector(
        "secret",
        _SECRET_LABEL,
        # A letters-only word after a colon is more likely to be prose than a password.
        rf"{_SECRET_LABEL}(?!(?<=:) ?\p{{L}}+(?![^\s.,])) ?[\"']?([^\s\"',;]{{5,}}[A-Za-z0-9])",
        str,
    ),
    _RegexDetector(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        is_valid=lambda iban: iban_remainder(iban) == 1,
    ),
    _RegexDetector(
        "card",
        "[0-9]{4}",
        r"\b([2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))\b",
        is_valid=lambda digits: luhn_remainder(digits) == 0,
    ),
    _RegexDetector(
        "ssn", "[0-9]-[0-9]", r"(?<![\w-])[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"
    ),
    _RegexDetector(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<!\w|[0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])",
        str,
        _is_identifying_ip,
    ),
    _RegexDetector(
        "ipv6",
        ":[0-9a-fA-F]*:",
        r"(?<![\w:])(?=[a-fA-F:]*[0-9])[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7}(?![\w:])",
        str.lower,
        _is_identifying_ip,
    ),
    # Country codes are not PII and are preserved: a number is the same entity with or without one.
    _RegexDetector(
        "phone",
        "[0-9]{4}",
        r"(?<![\w+])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    _RegexDetector(
        "phone",
        r"\+[0-9]",
        r"\+(?:[17][ .-]?((?:[ ().-]{0,2}[0-9]){10})"
        r"|(?:[0-9]{2,3}[ .-]|[0-9]{2})((?:[ ().-]{0,2}[0-9]){7,12}))\b",
    ),
    # There are too many national formats to list, so accept any format after a label except dates.
    _RegexDetector(
        "phone",
        rf"{_PHONE_LABEL}\(?[0-9]",
        rf"\b{_PHONE_LABEL}(?!{_DATE_PATTERN})(\(?[0-9](?:[ ()./-]{{0,3}}[0-9]){{6,12}})\b",
    ),
    _street_detector(
        "[0-9][A-Za-z]? [^a-z0-9]",
        rf"{_HOUSE_NUMBER} {_PLACE_NAME} (?:{_ENGLISH_STREET})\b",
    ),
    _street_detector(
        f"(?i:{STREET_SUFFIX}) [1-9]",
        rf"\b\p{{Lu}}\p{{Ll}}+ ?(?i:{STREET_SUFFIX}) {_HOUSE_NUMBER}",
    ),
    _street_detector(
        f"[0-9],? (?i:{_FRENCH_STREET}) ",
        rf"{_HOUSE_NUMBER},? (?i:{_FRENCH_STREET}) (?:(?:{_PARTICLE}) ){{0,2}}{_PLACE_NAME}\b",
    ),
    _street_detector(
        f"(?i:{_SPANISH_STREET}) ",
        rf"\b(?i:{_SPANISH_STREET}) (?:(?:{_PARTICLE}) ){{0,2}}{_PLACE_NAME},? {_HOUSE_NUMBER}",
    ),
    _NameDetector(),
)


def find_mentions(texts: pa.Array) -> dict[int, list[Mention]]:
    """Return sorted, non-overlapping mentions keyed by text index, omitting texts with none."""
    candidate_indices = _matching_indices(
        texts, "|".join(f"(?:{detector.cue})" for detector in _DETECTORS)
    )
    texts = texts.take(candidate_indices)
    strings = texts.to_pylist()
    covered = [bytearray(len(text)) for text in strings]
    mentions_by_row: dict[int, list[Mention]] = {}
    for detector in _DETECTORS:
        for row in _matching_indices(texts, detector.cue):
            for mention in detector.find(strings[row]):
                if not any(covered[row][mention.start : mention.end]):
                    covered[row][mention.start : mention.end] = b"\1" * (
                        mention.end - mention.start
                    )
                    mentions_by_row.setdefault(int(candidate_indices[row]), []).append(
                        mention
                    )
    return {row: sorted(mentions) for row, mentions in mentions_by_row.items()}


def _matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))
