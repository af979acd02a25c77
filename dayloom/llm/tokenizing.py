"""Tokenize text into token IDs using a `tokenizers` vocabulary file."""

import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from dayloom.llm.arrays import lengths_to_offsets, from_binary, to_binary

SLICE_BYTES = 8 * 2**20

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 64
# Lookup table of the leading bytes of UTF-8 characters that may be whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file so executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes texts without truncation or special tokens, treating special-token strings as text.

    Byte-level BPE never merges across the space before a word. For these vocabularies, texts are
    split into words and each distinct word is encoded once and cached, which produces the same
    IDs many times faster.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _get_token_byte_lengths(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs, with `end_id` after each text, and per-text offsets."""
        if self._token_bytes is None:
            ids, offsets = self._encode_whole(texts)
        else:
            ids, offsets = self._encode_by_word(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        rows = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(itertools.chain.from_iterable(rows), "<u4")
        return ids, lengths_to_offsets([len(row) for row in rows])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts, np.uint8)
        is_boundary = _find_word_starts(data)
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget()
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, to_binary(data, boundaries)]
        ).dictionary_encode()
        self._words = encoded.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[num_cached:])]
        )
        ids, word_offsets = from_binary(
            self._word_ids.take(encoded.indices[num_cached:]), "<u4"
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words in batches, then split the IDs by word using token byte lengths."""
        data, offsets = from_binary(words, np.uint8)
        is_batch_start = ~_find_word_starts(data)[offsets]
        is_batch_start[:-1] |= np.diff(offsets) == 1
        is_batch_start[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary(data, offsets[is_batch_start]).cast(pa.string())
        )
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _forget(self) -> None:
        self._words = self._word_ids = pa.array([], pa.binary())


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by non-whitespace."""
    mask = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    mask[spaces] = ~_MAY_BE_SPACE[data[spaces + 1]]
    return mask


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return byte lengths by token ID, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocab = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(byte in vocab for byte in pre_tokenizer.alphabet())
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocab.values()) + 1, np.int64)
    byte_lengths[list(vocab.values())] = list(map(len, vocab))
    return byte_lengths
