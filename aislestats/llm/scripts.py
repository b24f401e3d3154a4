"""Map Unicode letters to their script (writing system)."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np

# Inclusive code point ranges of the Unicode blocks of widely used scripts.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

NON_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
N_SCRIPTS = OTHER_SCRIPT + 1

_COMBINING_MARK = 255


class ScriptTable:
    """Lookup table from code point to script id.

    Ids start at 1 in ``SCRIPT_RANGES`` order. All unlisted scripts map to ``OTHER_SCRIPT``.
    """

    def __init__(self) -> None:
        self._numbers = np.full(sys.maxunicode + 1, OTHER_SCRIPT, np.uint8)
        for script_id, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
            for first, last in blocks:
                self._numbers[first : last + 1] = script_id
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._numbers[~np.strings.isalpha(characters)] = NON_LETTER
        combining_marks = [
            code for code in range(0x10000) if unicodedata.category(chr(code))[0] == "M"
        ]
        self._numbers[combining_marks] = _COMBINING_MARK

    def of(self, code_points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each code point's script id. Combining marks inherit their base character's."""
        scripts = self._numbers.take(code_points)
        mark_indices = np.flatnonzero(scripts == _COMBINING_MARK)
        is_text_start = np.isin(mark_indices, bounds)
        is_run_start = is_text_start | (np.diff(mark_indices, prepend=-2) > 1)
        base_scripts = np.where(is_text_start, NON_LETTER, scripts[mark_indices - 1])[
            is_run_start
        ]
        scripts[mark_indices] = base_scripts[np.cumsum(is_run_start) - 1]
        return scripts
