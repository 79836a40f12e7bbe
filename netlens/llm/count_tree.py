"""A task-local segment tree that incrementally updates a text's token count as the text is edited."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from operator import add

# Pre-tokenizer pattern for byte-level BPE. Possessive quantifiers avoid backtracking over long runs.
PRE_TOKEN_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

# Pre-token boundaries that do not depend on wider context: the last whitespace character before other text, and
# punctuation after a letter or digit. Separators 0x1C-0x1F are excluded because only Python treats them as whitespace.
_SAFE_SPLIT_PATTERN = re.compile(
    r"[^\S\x1c-\x1f](?=[\S\x1c-\x1f])|(?<=[^\W_])[,.;:!?、。，]"
)
# Number of code points on each side of a split point that determine whether it is safe.
_CONTEXT = 2


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text at pre-token boundaries, so that the leaves' token counts sum to that of the whole text.

    Every leaf except the last is at least ``leaf_chars`` long.
    """
    leaves, start = [], 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + leaf_chars):
        leaves.append(text[start : boundary.start()])
        start = boundary.start()
    return [*leaves, text[start:]]


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed complete binary tree: node 1 is the root, and node n is the sum of nodes 2n and 2n + 1."""
    level = leaves + [0] * ((1 << (len(leaves) - 1).bit_length()) - len(leaves))
    nodes = level
    while len(level) > 1:
        level = list(map(add, level[::2], level[1::2]))
        nodes = level + nodes
    return [0, *nodes]


@dataclass
class CountTree:
    """A text with segment trees of its code point (``chars``) and token (``tokens``) counts. Leaves may be empty."""

    text: str
    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(
        cls, text: str, count_tokens: Callable[[str], int], leaf_chars: int
    ) -> CountTree:
        leaves = split_into_leaves(text, leaf_chars)
        return cls(
            text,
            _build_sum_tree(list(map(len, leaves))),
            _build_sum_tree(list(map(count_tokens, leaves))),
        )

    def replace(
        self,
        start: int,
        end: int,
        replacement: str,
        count_tokens: Callable[[str], int],
        leaf_chars: int,
    ) -> int:
        """Replace ``text[start:end]`` and return the number of code points that were re-encoded.

        Re-encodes the leaves that overlap the edit, plus a neighbour if the edit could invalidate their split point.
        """
        first, region_start = self._leaf_at(start - _CONTEXT)
        last, last_start = self._leaf_at(end + _CONTEXT - 1)
        region = (
            self.text[region_start:start]
            + replacement
            + self.text[end : last_start + self.chars[last]]
        )
        self.text = self.text[:start] + replacement + self.text[end:]

        num_slots = last - first + 1
        is_oversized = len(region) > 2 * leaf_chars * num_slots
        leaves = split_into_leaves(
            region, leaf_chars if is_oversized else len(region) // num_slots + 1
        )
        leaves += [""] * (num_slots - len(leaves))
        self.chars = _replace_leaves(self.chars, first, last, list(map(len, leaves)))
        self.tokens = _replace_leaves(
            self.tokens, first, last, list(map(count_tokens, leaves))
        )
        return len(region)

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``, clamped to the text's bounds."""
        position = max(min(position, len(self.text) - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start


def _replace_leaves(
    nodes: list[int], first: int, last: int, values: list[int]
) -> list[int]:
    """Replace leaves ``first`` to ``last`` with ``values``, updating in place if they fit and rebuilding otherwise."""
    if len(values) > last - first + 1:
        # Only empty leaves have zero tokens, so the code point tree and the token tree drop the same leaves here.
        return _build_sum_tree(
            [
                value
                for value in nodes[len(nodes) // 2 : first] + values + nodes[last + 1 :]
                if value
            ]
        )
    nodes[first : last + 1] = values
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes
