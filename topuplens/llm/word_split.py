"""Pre-tokenization for byte-level BPE, matching how tiktoken splits text into words."""

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The pre-tokenization pattern used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or numbers in Unicode 17 and 18. The `regex` module recognizes them,
# but tiktoken follows Unicode 16 and treats them as unassigned.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF
    2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
RECENT_CHARS_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), RECENT_CODE_POINTS
    )
    + "]"
)
NONCHARACTER = "\uffff"


def split_texts(texts: pa.Array, pattern: str) -> list[list[str]]:
    """Return the matches of `pattern` in each text, treating `RECENT_CODE_POINTS` as unassigned."""
    find_words = regex.compile(pattern).findall
    masking_flags = pc.match_substring_regex(texts, RECENT_CHARS_PATTERN).to_pylist()
    return [
        (
            _split_masked(text, pattern)
            if needs_masking
            else find_words(text, concurrent=False)
        )
        for text, needs_masking in zip(texts.to_pylist(), masking_flags)
    ]


def _split_masked(text: str, pattern: str) -> list[str]:
    masked = regex.sub(RECENT_CHARS_PATTERN, NONCHARACTER, text)
    return [
        text[match.start() : match.end()] for match in regex.finditer(pattern, masked)
    ]
