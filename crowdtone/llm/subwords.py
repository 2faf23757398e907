"""Executor-side encoding of texts to token ids, using any tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
from collections.abc import Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crowdtone.llm.batches import (
    lengths_to_offsets,
    from_list_array,
    lookup_indices,
    split_words,
    to_list_array,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Each worker caches the token ids of this many words, at about 30 bytes per entry.
_MAX_CACHE_ENTRIES = 800_000
_WORDS_PER_CALL = 2_000

# Most words consist of these letters, optionally followed by a period or a comma.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([.,]?)")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(folder, name)


class SharedTokenizer:
    """A tokenizer file that is read on the driver and broadcast, so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str):
        self._definition = spark.sparkContext.broadcast(Path(path).read_bytes())

    def open(self) -> Encoder:
        return _get_encoder(self._definition.value)


class Encoder:
    """Produces the same ids as ``tokenizers`` with special tokens, truncation and padding disabled."""

    def __init__(self, definition: bytes, most_remembered: int = _MAX_CACHE_ENTRIES):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self._most_remembered = most_remembered
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))
        whitespace_probe = " One  two,\tthree\r\n\n4\x0b5\x0c6 "
        self._ignores_spacing = (
            self._ids(whitespace_probe)
            == self.encode_words(whitespace_probe.split()).flatten().to_pylist()
        )
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }
        self._endings = {suffix: self._ids(suffix) for suffix in ("", ".", ",")}
        probes = [_LETTERS, "a.", "McDonald,", "Éclair", "x" * 300]
        self._takes_shortcut = all(
            self._ids_by_shortcut(word) == self._ids(word) for word in probes
        ) and not any(
            _PLAIN_WORD_PATTERN.fullmatch(token.content)
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's offsets into them.

        If the tokenizer ignores whitespace, only words missing from this worker's cache are tokenized,
        which is several times faster than tokenizing the full texts.
        """
        if self._ignores_spacing:
            words = split_words(texts)
            ids, word_offsets = from_list_array(
                self._look_up(words.distinct.cast(pa.string())).take(words.codes)
            )
            offsets = word_offsets[words.bounds]
        else:
            ids, offsets = from_list_array(
                pa.array(
                    [self._ids(text.as_py()) for text in texts], pa.list_(pa.int32())
                )
            )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded independently."""
        ids = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return to_list_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_by_shortcut(self, word: str) -> list[int]:
        """Fast path: pass a plain word directly to the subword model, skipping costly normalization and pre-tokenization."""
        match = _PLAIN_WORD_PATTERN.fullmatch(word)
        if not match:
            return self._ids(word)
        subwords = self.tokenizer.model.tokenize(match[1].translate(self._spelling))
        return [subword.id for subword in subwords] + self._endings[match[2]]

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def _encode_new(self, words: list[str]) -> pa.ListArray:
        if self._takes_shortcut:
            return pa.array(map(self._ids_by_shortcut, words), pa.list_(pa.int32()))
        return self.encode_words(words)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return and cache the ids of distinct words. A full cache keeps its older half, which has the common words."""
        if (
            len(self._words) > self._most_remembered
            or self._words.nbytes > 32 * self._most_remembered
        ):
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        indices = lookup_indices(self._words, words)
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_new(cache_misses.to_pylist())]
        )
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, cache_misses]),
            word_ids,
        )
        return word_ids.take(indices)


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> Encoder:
    return Encoder(definition)
