"""Script detection by Unicode range, and tokenization into runs of same-script letters."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postflow.llm.words import TokenizedTexts, lengths_to_offsets, runs, to_utf8_buffer

# Inclusive code point ranges of the Unicode blocks for widely used scripts.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1, with one extra id for letters of any unlisted script.
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

_COMBINING_MARK = 255


def script_table() -> np.ndarray:
    """Build a code point lookup table: script id for letters, `_COMBINING_MARK` for marks, else 0."""
    script_ids = np.full(sys.maxunicode + 1, SCRIPT_COUNT - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            script_ids[first : last + 1] = script_id
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(len(script_ids))))), "U1"
    )
    script_ids[categories != "L"] = 0
    script_ids[categories == "M"] = _COMBINING_MARK
    return script_ids


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def script_words(
    texts: pa.Array, script_lookup: np.ndarray
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the UTF-32 words, with offsets relative to their text, and each distinct word's script.

    A combining mark inherits the script of the preceding letter.
    """
    code_units = code_points(to_utf8_buffer(texts)[0].decode())
    char_scripts = script_lookup[code_units]
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_mark = char_scripts == _COMBINING_MARK
    if is_mark.any():
        char_scripts[is_mark] = 0
        is_mark[offsets[offsets < len(code_units)]] = False
        char_scripts = char_scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(code_units))))
        ]
    words = runs(code_units, char_scripts, offsets)
    word_scripts = np.zeros(len(words.distinct), np.uint8)
    word_scripts[words.codes] = char_scripts[words.starts]
    text_starts = np.repeat(offsets[:-1], np.diff(words.bounds))
    return (
        words._replace(
            starts=words.starts - text_starts, ends=words.ends - text_starts
        ),
        word_scripts,
    )
