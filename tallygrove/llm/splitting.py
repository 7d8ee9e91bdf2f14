"""Regex text splitting with the letter and number classes pinned to Unicode 16.

Tokenizer libraries compile their patterns with the Unicode 16 tables. The ``regex`` package also
supports newer characters, and would classify them as letters where those libraries do not.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The code points of the letters and numbers that were assigned after Unicode 16.0.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_NEWER_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)


class RegexSplitter:
    """Finds all matches of a pattern. Only texts with newer characters take the slow path."""

    def __init__(self, pattern: str):
        unicode16_pattern = regex.sub(
            r"\\p\{[LN]\w?\}",
            lambda match: f"[{match[0]}--{_NEWER_UNICODE_PATTERN}]",
            pattern,
        )
        self._usual = regex.compile(pattern)
        self._narrowed = regex.compile(unicode16_pattern, regex.V1)

    def split(self, texts: Sequence[str]) -> list[pa.Array]:
        """Return the matches in each text as UTF-8 bytes."""
        has_newer_chars = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), _NEWER_UNICODE_PATTERN
        ).to_pylist()
        patterns = (self._narrowed if flag else self._usual for flag in has_newer_chars)
        matches = (
            pattern.findall(text, concurrent=False)
            for pattern, text in zip(patterns, texts)
        )
        return [pa.array(pieces, pa.binary()) for pieces in matches]
