"""Encode texts as packed token IDs using the tokenizers library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from foldgrade.llm.arrays import WordBatch, is_any_of, is_letter, strings_to_bytes

# Each cache entry takes about 150 bytes.
MAX_CACHED_WORDS = 1_200_000

_END_OF_LATIN = 0x250


@dataclass
class TokenEncoder:
    """Encode texts with a tokenizer's JSON ``definition``, appending ``end_id`` to every document.

    With ``by_word``, each distinct word is encoded only once, which is many times faster. This requires
    a tokenizer that drops whitespace and never produces a token that spans whitespace, or that spans an
    ASCII letter followed by one of ``marks``.
    """

    definition: str
    end_id: int
    by_word: bool = False
    marks: bytes = b'.,:;!?)"#$%&*'

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> TokenEncoder:
        """Load a tokenizer file. Raises ``ValueError`` if ``by_word`` changes the token IDs of a sample text."""
        definition = Path(path).read_text(encoding="utf-8")
        if by_word:
            encoder = cls(definition, end_id)
            sample = pa.array(
                [" ".join(f"It's  a\tWord{chr(mark)}s é\r\n12" for mark in cls.marks)]
            )
            if not np.array_equal(
                encoder._by_word(sample)[0], encoder._whole(sample)[0]
            ):
                raise ValueError(f"{path} can't be applied word by word")
        return cls(definition, end_id, by_word)

    def on_worker(self) -> TokenEncoder:
        """Default tokenizers to one thread and return this encoder. Spark already runs one worker per core."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self

    @cached_property
    def id_bytes(self) -> int:
        """Bytes per token ID: 2 if every ID fits in 16 bits, otherwise 4."""
        return (
            2
            if max(self.end_id, *self._new_tokenizer().get_vocab().values()) < 2**16
            else 4
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated little-endian token IDs, with ``end_id`` after each text, and per-text offsets."""
        data, byte_offsets = (
            self._by_word(texts) if self.by_word else self._whole(texts)
        )
        offsets = byte_offsets // self.id_bytes
        ids = np.insert(data.view(f"u{self.id_bytes}"), offsets[1:], self.end_id)
        return ids.astype(f"<u{self.id_bytes}", copy=False), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return strings_to_bytes(
            pa.array(self._packed(texts.to_pylist()), pa.large_binary())
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(
            texts,
            begins=lambda data: is_any_of(data, self.marks)
            & np.roll(is_letter(data), 1),
        )
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        cache = self._cache
        packed = _to_object_array(map(cache.get, distinct_words))
        cache_misses = np.flatnonzero(np.equal(packed, None))
        packed[cache_misses] = self._packed_words(distinct_words[cache_misses])
        if len(cache) + len(cache_misses) > MAX_CACHED_WORDS:
            cache.clear()
        cache.update(zip(distinct_words[cache_misses], packed[cache_misses]))
        data, byte_offsets = strings_to_bytes(
            pa.array(packed, pa.large_binary()).take(words.ids)
        )
        return data, byte_offsets[words.offsets]

    def _packed_words(self, words: np.ndarray) -> np.ndarray:
        """Encode words as packed IDs. Plain-letter words go directly to the model, which is three times faster."""
        char_map = self._spelling
        tokenize = self._tokenizer.model.tokenize
        typecode = self._array_kind
        remainder = pc.utf8_ltrim(
            pa.array(words, pa.large_string()), "".join(map(chr, char_map))
        )
        is_plain = pc.binary_length(remainder).to_numpy() == 0
        normalised_words = "\n".join(words[is_plain]).translate(char_map).split()
        packed = np.empty(len(words), object)
        packed[is_plain] = _to_object_array(
            array(typecode, [token.id for token in tokenize(word)]).tobytes()
            for word in normalised_words
        )
        packed[~is_plain] = _to_object_array(self._packed(words[~is_plain].tolist()))
        return packed

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each Latin letter to its model input, if preprocessing treats it the same anywhere in a word."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normaliser is None
            or pre_tokenizer is None
            or any(token.content.isalpha() for token in added_tokens)
        ):
            return {}

        def preprocess(text: str) -> list[str]:
            return [
                piece
                for piece, _ in pre_tokenizer.pre_tokenize_str(
                    normaliser.normalize_str(text)
                )
            ]

        normalised_letters = {
            letter: "".join(preprocess(letter))
            for letter in map(chr, range(_END_OF_LATIN))
            if letter.isalpha()
        }
        return {
            ord(letter): mapped
            for letter, mapped in normalised_letters.items()
            if mapped.split() == [mapped]
            and preprocess(f"{letter}a{letter}a{letter}")
            == [f"{mapped}a{mapped}a{mapped}"]
        }

    @property
    def _array_kind(self) -> str:
        return "H" if self.id_bytes == 2 else "I"

    def _packed(self, texts: list[str]) -> list[bytes]:
        typecode = self._array_kind
        return [
            array(typecode, encoding.ids).tobytes()
            for start in range(0, len(texts), 500)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + 500], add_special_tokens=False
            )
        ]

    def _new_tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    _tokenizer = cached_property(_new_tokenizer)

    @cached_property
    def _cache(self) -> dict[str, bytes]:
        return {}


def _to_object_array(values: Iterable) -> np.ndarray:
    """Build an object array, since NumPy's fixed-width bytes dtype would strip trailing null bytes."""
    return np.fromiter(values, object)
