"""Batch tokenization using a tokenizer file from the ``tokenizers`` library. Runs on executors."""

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starsift.llm.words import sizes_to_offsets

# Above this size the word cache is halved, keeping the earliest words, which tend to be frequent.
MAX_MEMORY_BYTES = 48 * 2**20
_CHARACTERS_PER_CALL = 2**12
_MARK = "^"
# Sample words used to detect whether surrounding whitespace changes a word's token ids.
_PROBE_WORDS = ["Alpha", "it's", "12", "(é)", "beta.", "'s", "Gamma"]


class Encoder:
    """Encodes texts without special tokens.

    If the tokenizer drops whitespace and never merges across it, texts are tokenized word by word
    and each distinct word is encoded only once. Otherwise, texts are encoded whole.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = pa.array([], pa.string()), self._encode_each([])
        self._mark_ids = self._encode_each([_MARK])[0].as_py()

        expected_ids = self._encode_each(_PROBE_WORDS).flatten().to_pylist()
        probes = [
            sep.join(["", *_PROBE_WORDS, ""]) for sep in (*" \t\n\v\f\r", " \r\n ")
        ]
        self.is_by_word = all(
            ids == expected_ids for ids in self._encode_each(probes).to_pylist()
        )

    def encode(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's start offset, plus a final end offset."""
        if not self.is_by_word:
            encoded = pa.concat_arrays(
                map(self._encode_each, _batch_texts(texts.to_pylist()))
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()

        words = pc.ascii_split_whitespace(texts.cast(pa.string()).combine_chunks())
        dict_array = words.values.dictionary_encode()
        word_offsets = words.offsets.to_numpy()
        encoded = self._ids_of(dict_array.dictionary).take(dict_array.indices)
        pa.default_memory_pool().release_unused()
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only cache misses."""
        cached_words, ids = self._memory
        matches = pc.index_in(cached_words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(cached_words) + np.arange(len(misses))
        encoded = [
            self._encode_words(batch)
            for batch in _batch_texts(words.take(misses).to_pylist())
        ]
        ids = pa.concat_arrays([ids, *encoded])
        self._remember(pa.concat_arrays([cached_words, words.take(misses)]), ids)
        return ids.take(cache_idx)

    def _remember(self, known: pa.Array, ids: pa.Array) -> None:
        while len(known) and known.nbytes + ids.nbytes > MAX_MEMORY_BYTES:
            known = known[: len(known) // 2]
            ids = ids[: len(ids) // 2]
        self._memory = known, ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string, which is much faster than one string per word."""
        ids = self._encode_each([f" {_MARK} ".join([*words, ""])]).values.to_numpy()
        is_delimiter = (
            ids == self._mark_ids[-1] if len(self._mark_ids) == 1 else np.zeros(0, bool)
        )
        if is_delimiter.sum() != len(words):
            return self._encode_each(words)
        ends = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, ends).astype(np.int32), ids[~is_delimiter]
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


def _batch_texts(texts: list[str]) -> list[list[str]]:
    ends = sizes_to_offsets([len(text) + 1 for text in texts])[1:]
    batch_starts = np.flatnonzero(np.diff(ends // _CHARACTERS_PER_CALL, prepend=-1))
    return [
        texts[start:end]
        for start, end in itertools.pairwise([*batch_starts, len(texts)])
    ]


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached across a worker's tasks."""
    return Encoder(definition)
