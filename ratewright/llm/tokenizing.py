"""Encode text as token ids using a ``tokenizers`` definition file."""

import os
import sys
from array import array
from dataclasses import dataclass, field
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ratewright.llm.arrays import lengths_to_offsets, pack, unpack

# Token ids are passed between tasks as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Target bytes of text per encoding batch. Larger batches need proportionally fewer word lookups.
ENCODED_BYTES = 4 << 20

# Maximum number of words cached per worker, and of uncached words encoded as a single string.
WORD_CACHE_SIZE = 300_000
WORDS_PER_CALL = 128

# Split from the preceding word, which would otherwise need a cache entry per punctuation mark.
BOUNDARY_PUNCTUATION = ",."


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer to send to tasks, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, path: str | os.PathLike, end_id: int) -> "Vocabulary":
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Tokenizer results are large, so encode one text at a time to limit memory use.
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            ids.fromlist(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
            offsets.append(len(ids))
        return np.array(ids, TOKEN_ID_DTYPE), np.array(offsets)


class _WordEncoder(_TextEncoder):
    """Encoder that produces the same ids several times faster by caching them per distinct word.

    Byte-level BPE never merges a word with the whitespace or punctuation that follows it, so texts
    can safely be split at those boundaries.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = unpack(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, pack(data, word_offsets)]
        ).dictionary_encode()
        ids_by_word = pa.concat_arrays(
            [self._ids, self._encode_words(words.dictionary[n_cached:])]
        )
        self._words, self._ids = (
            words.dictionary[:WORD_CACHE_SIZE],
            ids_by_word[:WORD_CACHE_SIZE],
        )
        ids, offsets = unpack(ids_by_word.take(words.indices[n_cached:]))
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = unpack(words)
        can_concat = _find_word_boundaries(data)[offsets]
        can_concat[::WORDS_PER_CALL] = False
        ids, _ = super().encode(pack(data, offsets[~can_concat]).cast(pa.string()))
        return pack(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that no token can span.

    A boundary occurs where a space or line feed follows a non-whitespace character, or where a
    ``BOUNDARY_PUNCTUATION`` character follows a lowercase ASCII letter.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == 0x20) | (next_bytes == 0x0A)) & (
        prev_bytes > 0x20
    )
    non_ascii = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[non_ascii + 1] = ~_build_whitespace_suffix_table()[
        data[non_ascii - 1], data[non_ascii]
    ]
    is_punctuation = np.logical_or.reduce(
        [next_bytes == ord(char) for char in BOUNDARY_PUNCTUATION]
    )
    is_boundary[1:-1] |= (
        is_punctuation & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    )
    return is_boundary


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table flagging possible non-ASCII whitespace by its last two UTF-8 bytes."""
    table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1))):
        table[tuple(space.encode()[-2:])] = True
    return table


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all("!" <= char <= "~" for token in added_tokens for char in token.content)
        and not any(
            char in token.content
            for token in added_tokens
            for char in BOUNDARY_PUNCTUATION
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _TextEncoder:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (_WordEncoder if _preserves_word_boundaries(tokenizer) else _TextEncoder)(
        tokenizer
    )
