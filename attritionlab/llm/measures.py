"""Measurements of whole texts that quality rules and models share."""

from __future__ import annotations

import numpy as np

from attritionlab.llm.text import SPACES, Block, shingles

SYMBOLS = b"#*$%&|<>"
_LETTERS = list(range(ord("a"), ord("z") + 1))
_CAPITALS = list(range(ord("A"), ord("Z") + 1))

# n_words, word_chars (code points in words), n_symbols, n_lines (with a word), n_dup_lines (equal to
# an earlier line), n_repeat_words (words in 3-word windows that the text holds twice or more),
# n_distinct words, n_capitals, n_small (ASCII letters), n_digits, n_marks (sentence punctuation).
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
            "n_distinct", "n_capitals", "n_small", "n_digits", "n_marks")


def measure(block: Block, i: int) -> tuple[int, ...]:
    """MEASURES of text ``i`` of a block."""
    words, text = block.words(i), block.text(i)
    counts = np.bincount(text, minlength=256)
    code_points = len(text) - counts[0x80:0xC0].sum()
    seen, n_lines, n_dup_lines = set(), 0, 0
    for line in text.tobytes().split(b"\n"):
        if line.strip():
            n_lines += 1
            n_dup_lines += line in seen
            seen.add(line)
    repeated = np.zeros(len(words) + 2, bool)
    _, which, times = np.unique(shingles(words, 3), return_inverse=True, return_counts=True)
    at = np.flatnonzero(times[which] > 1)
    for k in range(3):
        repeated[at + k] = True
    return (len(words), int(code_points - counts[list(SPACES)].sum()),
            int(counts[list(SYMBOLS)].sum()), n_lines, n_dup_lines, int(repeated.sum()),
            len(np.unique(words)), int(counts[_CAPITALS].sum()), int(counts[_LETTERS].sum()),
            int(counts[0x30:0x3A].sum()), int(counts[list(b".,;:!?")].sum()))
