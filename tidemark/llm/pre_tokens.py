"""Pre-tokenize texts for BPE using Unicode 16 character classes.

This matches the Unicode version used by tiktoken. The ``regex`` package supports a later version,
which would produce different token IDs for texts containing newer characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tidemark.llm.texts import TextBatch

# Matches contractions; runs of letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MARK, _LETTER, _NUMBER, _BLANK = range(4)

# Code points of the letters and numbers added in Unicode 17 and 18.
_NEWER_UNICODE_LETTERS = (
    """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1
    AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2
    1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
    3D000-3FC3F""".split()
)
_NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6".split()
_NONCHARACTER = chr(0xFFFF)


def _build_regex_character_class(spans: list[str]) -> str:
    char_ranges = (
        "-".join(chr(int(code_point, 16)) for code_point in span.split("-"))
        for span in spans
    )
    return f"[{''.join(char_ranges)}]"


_NEWER_UNICODE_PATTERN = _build_regex_character_class(
    _NEWER_UNICODE_LETTERS + _NEWER_UNICODE_NUMBERS
)


def split(pattern: regex.Pattern, texts: pa.Array) -> Iterator[list[str]]:
    """Yield the pattern's matches for each text. A null text has no matches."""
    newer_char_flags = pc.match_substring_regex(
        texts, _NEWER_UNICODE_PATTERN
    ).to_pylist()
    for text, has_newer_chars in zip(
        texts.fill_null("").to_pylist(), newer_char_flags, strict=True
    ):
        if has_newer_chars or pattern.groups:
            masked = regex.sub(_NEWER_UNICODE_PATTERN, _NONCHARACTER, text)
            yield [
                text[match.start() : match.end()] for match in pattern.finditer(masked)
            ]
        else:
            yield pattern.findall(text, concurrent=False)


class PreTokenizer:
    """Splits a batch of texts into pre-tokens, with a vectorized fast path for `SPLIT_PATTERN`."""

    def __init__(self, pattern: regex.Pattern) -> None:
        default = regex.compile(SPLIT_PATTERN)
        is_default = (pattern.pattern, pattern.flags) == (
            default.pattern,
            default.flags,
        )
        self._pattern = pattern
        self._classes = _build_character_class_table() if is_default else None

    def pre_tokens(self, column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """Return dictionary-encoded pre-tokens as (indices, dictionary, per-text offsets)."""
        if self._classes is None:
            matches = (
                list(filter(None, tokens)) for tokens in split(self._pattern, column)
            )
            token_lists = pa.array(matches, pa.large_list(pa.large_binary()))
            encoded = token_lists.flatten().dictionary_encode()
            return (
                encoded.indices.to_numpy(),
                encoded.dictionary,
                token_lists.offsets.to_numpy(),
            )
        texts = TextBatch.of(column)
        boundaries = np.flatnonzero(self._edges(texts))
        return *texts.distinct(boundaries[:-1], boundaries[1:]), np.searchsorted(
            boundaries, texts.bounds
        )

    def _edges(self, texts: TextBatch) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token, plus a trailing True end sentinel."""
        data = texts.data
        classes = np.frombuffer(
            bytearray(data).translate(self._classes[:256]), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        classes[non_ascii] = self._classes[code_points].repeat(
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run that precedes non-whitespace.
        # If it is a space, attach it to the next pre-token.
        is_boundary[texts.bounds] = False
        last_whitespace = np.flatnonzero(is_boundary[1:] & (classes == _BLANK))
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = is_boundary[texts.bounds] = True

        apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
        remaining_bytes = texts.bounds[texts.owners(apostrophes) + 1] - apostrophes
        for suffix in _CONTRACTIONS:
            starts = apostrophes[remaining_bytes > len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                starts = starts[data[starts + offset] == letter]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        return is_boundary


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to its character class in `SPLIT_PATTERN`."""
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    classes = np.full(len(characters), _MARK, np.uint8)
    class_by_pattern = {r"\p{L}": _LETTER, r"\p{N}": _NUMBER, r"\s": _BLANK}
    for pattern, class_id in class_by_pattern.items():
        for run in regex.finditer(f"{pattern}+", characters):
            classes[run.start() : run.end()] = class_id
    for span in _NEWER_UNICODE_LETTERS + _NEWER_UNICODE_NUMBERS:
        bounds = [int(code_point, 16) for code_point in span.split("-")]
        classes[bounds[0] : bounds[-1] + 1] = _MARK
    return classes
