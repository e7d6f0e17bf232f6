"""Deterministic PII surrogates derived only from a secret key, the entity and an attempt number."""

from __future__ import annotations

import hmac
import itertools
import re
import string
import struct
import unicodedata
from collections.abc import Iterator, Sequence

from tidemark.llm.entities import (
    EMAIL_SEPARATOR,
    KEY_PREFIX,
    STREET_SUFFIX,
    STREET_WORD,
    iban_remainder,
    luhn_remainder,
    deobfuscate_email,
)
from tidemark.llm.person_names import NAME_KINDS, SURNAME, detect_script

# After this many collisions, treat the format's value space as exhausted and append extra digits.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 64
_MAX_SAME_STREET_ATTEMPTS = 16
# First and last basic letter of each script, keyed by Unicode character name prefix.
_ALPHABETS = {
    "ARABIC": "بغ",
    "CJK": "一龥",
    "CYRILLIC": "ая",
    "DEVANAGARI": "कन",
    "GREEK": "αρ",
    "HANGUL": "가힣",
    "HEBREW": "את",
    "HIRAGANA": "あん",
    "KATAKANA": "アン",
    "THAI": "กฮ",
}
# IPv4 octet values by digit count. The first octet is restricted to regular host addresses.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 255)}
_FIRST_OCTETS = {
    1: range(1, 10),
    2: range(11, 100),
    3: [*range(100, 127), *range(128, 224)],
}


class _HmacRandom:
    """A deterministic pseudorandom generator seeded with the HMAC-SHA-256 of the given labels."""

    def __init__(self, key: bytes, *labels: object) -> None:
        self._numbers = self._stream(hmac.digest(key, repr(labels).encode(), "sha256"))

    def choice[T](self, options: Sequence[T]) -> T:
        return options[next(self._numbers) % len(options)]

    def alike(self, text: str, latin_range: str = "az") -> str:
        """Randomize digits and letters, preserving character class, script and case."""
        return "".join(self._alike(character, latin_range) for character in text)

    def _alike(self, character: str, latin_range: str) -> str:
        if character.isdecimal():
            return chr(ord(character) - int(character) + self.choice(range(10)))
        if not character.isalpha():
            return character
        first, last = _ALPHABETS.get(
            unicodedata.name(character, "").partition(" ")[0], latin_range
        )
        letter = chr(self.choice(range(ord(first), ord(last) + 1)))
        return letter.upper() if character.isupper() else letter

    @staticmethod
    def _stream(seed: bytes) -> Iterator[int]:
        for counter in itertools.count():
            yield from struct.unpack(
                "<8I", hmac.digest(seed, str(counter).encode(), "sha256")
            )


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate in canonical form. Increment ``attempt`` to get another candidate."""
    if kind in NAME_KINDS:
        return _generate_name(key, kind, value, attempt)
    rng = _HmacRandom(key, kind, value, attempt)
    extra_digits = rng.alike("0" * (attempt // _MAX_FORMAT_PRESERVING_ATTEMPTS))
    match kind:
        case "email":
            local_part, _, domain = value.rpartition("@")
            domain_name, _, tld = domain.rpartition(".")
            return f"{rng.alike(local_part)}{extra_digits}@{_HmacRandom(key, domain).alike(domain_name)}.{tld}"
        case "phone":
            first_digit = "0" if value[0] == "0" else rng.choice("23456789")
            exchange_digit = rng.choice("23456789")
            return (
                first_digit
                + rng.alike(value[1:3])
                + exchange_digit
                + rng.alike(value[4:])
                + extra_digits
            )
        case "card":
            payload = value[0] + rng.alike(value[1:-1]) + extra_digits
            return payload + str(-luhn_remainder(payload + "0") % 10)
        case "iban":
            country = value[:2]
            account = rng.alike(value[4:]) + extra_digits
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ssn":
            area, group, serial = (
                rng.choice(range(1, end)) for end in (666, 100, 10_000)
            )
            return f"{area:03}{group:02}{serial:04}{extra_digits}"
        case "ipv4":
            octet_ranges = zip(
                value.split("."), [_FIRST_OCTETS, *[_OCTETS] * 3], strict=True
            )
            return (
                ".".join(
                    str(rng.choice(ranges[len(octet)]))
                    for octet, ranges in octet_ranges
                )
                + extra_digits
            )
        case "ipv6":
            return value[0] + rng.alike(value[1:], "af") + extra_digits
        case "street":
            return " ".join(
                _generate_address_word(key, rng, word, attempt)
                for word in value.split()
            )
        case "secret":
            prefix = re.match(f"{KEY_PREFIX}|", value)[0]
            rest = value[len(prefix) :]
            is_hex = all(character in string.hexdigits for character in rest)
            return prefix + rng.alike(rest, "af" if is_hex else "az") + extra_digits
    raise ValueError(f"unknown kind of entity: {kind}")


def format_surrogate(kind: str, surrogate: str, mention: str) -> str:
    """Format a surrogate to match the punctuation and case of the mention it replaces."""
    if kind in ("phone", "card", "iban", "ssn"):
        surrogate_chars = iter(surrogate)
        formatted = "".join(
            next(surrogate_chars) if c.isalnum() else c for c in mention
        )
        return formatted + "".join(surrogate_chars)
    if kind == "secret":
        return surrogate
    if kind == "street":
        words = iter(surrogate.split())
        return re.sub(
            "[^ ,]+",
            lambda match: next(words).title() if match[0].istitle() else next(words),
            mention,
        )
    if kind in NAME_KINDS:
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind == "email":
        separators = iter(re.findall(EMAIL_SEPARATOR, mention))
        return re.sub(
            "[@.]",
            lambda _: next(separators),
            _match_case(deobfuscate_email(mention), surrogate),
        )
    return _match_case(mention, surrogate)


def _match_case(mention: str, surrogate: str) -> str:
    if mention.isupper():
        return surrogate.upper()
    pairs = zip(surrogate, mention.ljust(len(surrogate)), strict=False)
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def _generate_address_word(
    key: bytes, rng: _HmacRandom, word: str, attempt: int
) -> str:
    """Generate a surrogate for one word of a street address.

    Addresses on the same street share a surrogate street name unless its house numbers run out.
    """
    if word[0].isdecimal():
        return rng.choice("123456789") + rng.alike(word[1:])
    if re.fullmatch(STREET_WORD, word, re.IGNORECASE):
        return word
    stem, suffix = re.fullmatch(f"(.+?)({STREET_SUFFIX}|)", word).groups()
    return (
        _generate_name(key, SURNAME, stem, attempt // _MAX_SAME_STREET_ATTEMPTS)
        + suffix
    )


def _generate_name(key: bytes, kind: str, name: str, attempt: int) -> str:
    script = detect_script(name)
    if script is None:
        return _HmacRandom(key, kind, name, attempt).alike(
            name + name[-1] * (attempt // 8)
        )
    known_names = script.given_names.get(kind, [])
    if name in known_names and attempt == 0:
        # Map known names through a keyed cyclic permutation so their surrogates never collide.
        shuffled_names = sorted(
            known_names,
            key=lambda candidate: hmac.digest(key, candidate.encode(), "sha256"),
        )
        return shuffled_names[shuffled_names.index(name) - 1]
    # Masculine and feminine forms of a surname keep their inflections and share a surrogate stem.
    inflections = script.inflections if kind == SURNAME else []
    inflection = next((suffix for suffix in inflections if name.endswith(suffix)), "")
    rng = _HmacRandom(key, kind, name.removesuffix(inflection), attempt)
    n_syllables = (2 if kind == SURNAME else 1) + attempt // 4
    letter_sets = [script.consonants, script.vowels] * n_syllables
    stem = "".join(rng.choice(letters) for letters in letter_sets)
    if inflection:
        return stem + rng.choice(script.consonants) + inflection
    return stem + rng.choice(script.endings[kind])
