"""Tokenization with the ``tokenizers`` library, called at most once per distinct word per batch."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spokelake.llm.tasks import to_binary_array, to_bytes_and_offsets

BATCH_BYTES = 4 * 2**20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 48
MAX_TOKENIZER_BYTES = 64 * 2**20
PUNCTUATION_MARKS = ".,;:!?"

# Byte classes >= _SIGN are visible ASCII. No whitespace has a UTF-8 lead byte from C3 to DF.
_OTHER, _SPACE, _LINE_FEED, _TWO_BYTE_LEAD, _SIGN, _MARK, _LETTER = range(7)
_BYTE_CLASS_TABLE = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS_TABLE[[ord(" "), ord("\n")]] = _SPACE, _LINE_FEED
_BYTE_CLASS_TABLE[0xC3:0xE0] = _TWO_BYTE_LEAD
_BYTE_CLASS_TABLE[0x21:0x7F] = _SIGN
_BYTE_CLASS_TABLE[list(PUNCTUATION_MARKS.encode())] = _MARK
_BYTE_CLASS_TABLE[list(string.ascii_letters.encode())] = _LETTER

# Matches an optional space followed by Latin, Greek or Cyrillic letters.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")
# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_UNPRINTABLE_TO_CODE_POINT = {
    byte: 0x100 + i for i, byte in enumerate(_UNPRINTABLE_BYTES)
}


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a tokenizer file under the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    A byte-level tokenizer never merges a word with the space or punctuation that follows it, so
    texts are split at those boundaries and token ids are cached per word. Other tokenizers fall
    back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_words = _encodes_words_independently(json.loads(definition))
        self._known: dict[bytes, bytes] = {}
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and their ``n + 1`` offsets."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[2:-1] = _word_start_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded, word_offsets = to_bytes_and_offsets(
            self._ids_of(distinct_words).take(words.indices)
        )
        ids = encoded.view("<u4")
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)] // 4
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        encoded_words = list(map(self._known.get, words))
        for i in [i for i, ids in enumerate(encoded_words) if ids is None]:
            word = words[i]
            encoded_words[i] = array("I", self._ask_tokenizer(word)).tobytes()
            if (
                len(self._known) < MAX_CACHED_WORDS
                and len(word) <= MAX_CACHED_WORD_BYTES
            ):
                self._known[word] = encoded_words[i]
        return pa.array(encoded_words, pa.binary())

    def _ask_tokenizer(self, word: bytes) -> list[int]:
        text = word.decode()
        if self._by_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            # The pre-tokenizer would not split this word, and calling the model directly is 3x faster.
            byte_level_text = word.decode("latin-1").translate(
                _UNPRINTABLE_TO_CODE_POINT
            )
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].isalpha()
            or set(token["content"]) & set(PUNCTUATION_MARKS + " \n")
            for token in definition.get("added_tokens", [])
        )
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[2:]`` marking the bytes where a token must start.

    A token must start at a space or line feed after a visible character, at a visible character
    after a single line feed, and at any of ``PUNCTUATION_MARKS`` after an ASCII letter.
    """
    byte_classes = _BYTE_CLASS_TABLE.take(data)
    prev2 = byte_classes[:-2]
    prev1 = byte_classes[1:-1]
    current = byte_classes[2:]
    after_visible = (prev1 >= _SIGN) | (prev2 == _TWO_BYTE_LEAD)
    return (
        (((current == _SPACE) | (current == _LINE_FEED)) & after_visible)
        | ((current >= _SIGN) & (prev1 == _LINE_FEED) & (prev2 >= _SIGN))
        | ((current == _MARK) & (prev1 == _LETTER))
    )


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: str) -> CachingEncoder:
    return CachingEncoder(definition)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], CachingEncoder]:
    """Broadcast the tokenizer at ``path`` and return a function that gets its encoder in any task.

    The file only needs to exist on the driver.
    """
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_cached_encoder(definition.value)
