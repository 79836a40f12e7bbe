"""Split a text into pre-tokens exactly where tiktoken does, for use within tasks.

tiktoken and ``regex`` each bring their own Unicode tables, so a recently added character may be a letter to one and
unassigned to the other. While a text is scanned, a character of the class that tiktoken sees stands in for it.
"""

from __future__ import annotations

import sys
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import regex
import tiktoken

# A long-established member of each class that split patterns tell apart, and a character that is in none of them.
_CLASS_REPRESENTATIVES = {
    r"\p{L}": "\N{HEBREW LETTER ALEF}",
    r"\p{N}": "\N{VULGAR FRACTION ONE HALF}",
    r"\s": "\N{EM SPACE}",
}
_OTHER_REPRESENTATIVE = "\N{REPLACEMENT CHARACTER}"
_SURROGATES, _PLANES = range(0xD800, 0xE000), 17


def split_pre_tokens(pattern: str, text: str) -> list[str]:
    """The matches of a ``pattern`` that leaves out no character, by tiktoken's letters, numbers and spaces."""
    scanned = (
        text
        if text.isascii()
        else _from_code_points(_build_substitution_table().take(_to_code_points(text)))
    )
    # Keeping the interpreter lock between matches nearly halves the time of a scan.
    pieces = _compile_pattern(pattern).findall(scanned, concurrent=False)
    if scanned == text:
        return pieces
    return [
        text[start:end]
        for start, end in pairwise(accumulate(map(len, pieces), initial=0))
    ]


@cache
def _compile_pattern(pattern: str) -> regex.Pattern:
    return regex.compile(pattern)


@cache
def _build_substitution_table() -> np.ndarray:
    """The code point to scan in place of each, found by asking both libraries for the members of every class."""
    table = np.arange(sys.maxunicode + 1, dtype="<u4")
    planes = [
        _from_code_points(plane)
        for plane in np.array_split(np.delete(table, _SURROGATES), _PLANES)
    ]
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    lost, gained = {}, {}
    for members, example in _CLASS_REPRESENTATIVES.items():
        probe = tiktoken.Encoding(
            "class", pat_str=members, mergeable_ranks=single_bytes, special_tokens={}
        )
        for plane in planes:
            wanted = _to_code_points(probe.decode(probe.encode_ordinary(plane)))
            seen = _to_code_points("".join(regex.findall(f"{members}+", plane)))
            lost |= dict.fromkeys(
                np.setdiff1d(seen, wanted, assume_unique=True).tolist(),
                ord(_OTHER_REPRESENTATIVE),
            )
            gained |= dict.fromkeys(
                np.setdiff1d(wanted, seen, assume_unique=True).tolist(), ord(example)
            )
    changed = lost | gained
    table[list(changed)] = list(changed.values())
    return table


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")
