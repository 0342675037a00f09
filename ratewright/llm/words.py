"""Tokenize text in any script into lowercase words: runs of letters, marks and digits."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewright.llm import arrays

# Inclusive Unicode code point ranges of widely used scripts.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xA720, 0xA7FF), (0xFF21, 0xFF5A)],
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

# These scripts are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPTS = ("Kana", "Han")

# Reserved script ids. The scripts in SCRIPT_RANGES are numbered from 2.
NO_LETTER, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

SHINGLE_WORDS = 5


class Words(NamedTuple):
    """A tokenized batch of texts. ``starts`` holds each word's character offset within its text."""

    points: np.ndarray
    edges: np.ndarray
    starts: np.ndarray
    text: np.ndarray

    def hashes(self, max_chars: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``max_chars`` characters."""
        positions = arrays.concat_ranges(0, np.diff(self.edges))
        factors = arrays.mix64(
            np.arange(1, positions.max(initial=0) + 2, dtype=np.uint64)
        )
        factors[max_chars or len(factors) :] = 0
        return arrays.mix64(
            np.add.reduceat(self.points * factors.take(positions), self.edges[:-1])
        )

    def distinct(self) -> tuple["Words", np.ndarray]:
        """Return the unique words and each original word's index into them."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        indices = np.zeros(len(encoded.dictionary), np.int64)
        indices[codes] = np.arange(len(codes))
        lengths = np.diff(self.edges)[indices]
        points = self.points.take(arrays.concat_ranges(self.edges[indices], lengths))
        unique = Words(
            points,
            arrays.lengths_to_offsets(lengths),
            self.starts[indices],
            self.text[indices],
        )
        return unique, codes

    def families(self, n_texts: int) -> np.ndarray:
        """Return each text's shingle MinHash. Near-duplicates usually match; others rarely do."""
        n_words = np.bincount(self.text, minlength=n_texts)
        hashes = self.hashes()
        n_shingles = np.maximum(n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
        first_word = arrays.concat_ranges(
            arrays.lengths_to_offsets(n_words)[:-1], n_shingles
        )
        text_indices = self.text.take(first_word)
        shingles = np.zeros(len(first_word), np.uint64)
        last_word = np.cumsum(n_words).take(text_indices) - 1
        for i in range(SHINGLE_WORDS):
            shingles = arrays.mix64(
                shingles + hashes.take(np.minimum(first_word + i, last_word))
            )
        min_hashes = np.full(n_texts, np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, text_indices, shingles.view(np.int64))
        return min_hashes

    def scripts(self) -> np.ndarray:
        """Return each word's script id, or ``NO_LETTER`` for numbers.

        A mixed-script word gets the script listed last in ``SCRIPT_RANGES``.
        """
        return np.maximum.reduceat(
            _build_character_tables().scripts.take(self.points), self.edges[:-1]
        )


def split(texts: pa.Array) -> Words:
    tables = _build_character_tables()
    decoded = str(memoryview(arrays.unpack(texts)[0]), "utf-8")
    points = tables.folded.take(np.frombuffer(decoded.encode("utf-32-le"), "<u4"))
    text_offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    non_latin1 = np.flatnonzero(points > 0xFF)
    unspaced = non_latin1[tables.stands_alone[points[non_latin1]]]
    is_word_char = points > 0
    starts, ends = arrays.find_true_runs(
        is_word_char, np.concatenate([text_offsets, unspaced, unspaced + 1])
    )
    text_indices = arrays.parent_indices(np.diff(np.searchsorted(starts, text_offsets)))
    word_offsets = arrays.lengths_to_offsets(ends - starts)
    return Words(
        points.compress(is_word_char),
        word_offsets,
        starts - text_offsets[text_indices],
        text_indices,
    )


class _CharacterTables(NamedTuple):
    """Lookup tables by code point. ``folded`` is the lowercase form, or 0 for word separators."""

    folded: np.ndarray
    scripts: np.ndarray
    stands_alone: np.ndarray


@cache
def _build_character_tables() -> _CharacterTables:
    categories = "".join(
        unicodedata.category(chr(point))[0] for point in range(sys.maxunicode + 1)
    )
    categories = np.frombuffer(categories.encode(), "S1")
    word_chars = np.flatnonzero(np.isin(categories, [b"L", b"M", b"N"]))
    folded = np.zeros(len(categories), np.uint32)
    folded[word_chars] = [ord(chr(point).lower()[0]) for point in word_chars.tolist()]
    scripts = np.full(len(categories), OTHER_SCRIPT, np.uint8)
    is_unspaced = np.zeros(len(categories), bool)
    for script_id, (name, ranges) in enumerate(
        SCRIPT_RANGES.items(), start=OTHER_SCRIPT + 1
    ):
        for first, last in ranges:
            scripts[first : last + 1], is_unspaced[first : last + 1] = (
                script_id,
                name in UNSPACED_SCRIPTS,
            )
    scripts[categories != b"L"] = NO_LETTER
    return _CharacterTables(folded, scripts, is_unspaced)
