"""Text encoding with a ``tokenizers`` tokenizer, cached so that each distinct word is tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.arrays import (
    Words,
    binary_array,
    is_non_whitespace,
    counts_to_offsets,
)

# The cache of words and token ids is cleared when it exceeds this size.
MEMO_BYTES = 64 << 20
IDS = pa.list_(pa.uint32())
# Sample text with every kind of whitespace next to letters, digits, combining marks and punctuation.
_PROBE = " It's 10  o'clock,\tΟΔΟΣ Σ\n\n\u0301e ;\x0b;\x0c漢 字\r\n's 1 2 "


class WordEncoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    If the tokenizer discards whitespace and no token spans it, texts are encoded word by word and each word's ids
    are cached. Otherwise whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        """Load the tokenizer from ``definition``, the contents of its file, and disable truncation and padding."""
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " ".join(
            [
                _PROBE,
                *(
                    token.content
                    for token in self.tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self.splits_at_white_space = (
            self._ask([probe]).flatten() == self._ask(probe.split()).flatten()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset. Nulls are treated as empty."""
        if not self.splits_at_white_space:
            ids = self._ask(texts.fill_null("").to_pylist())
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        words = Words.of(texts)
        word_bytes = words.data[is_non_whitespace(words.data)]
        dict_encoded = binary_array(
            word_bytes, counts_to_offsets(words.ends - words.starts)
        ).dictionary_encode()
        ids = self._recall(dict_encoded.dictionary.cast(pa.string())).take(
            dict_encoded.indices
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets]

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing and caching any cache misses."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        hit_indices = np.flatnonzero(matches >= 0)
        cache_indices[matches[hit_indices]] = hit_indices
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays([self._ids, self._ask(uncached_words.to_pylist())])
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _ask(self, texts: list[str]) -> pa.ListArray:
        # Encode one text at a time: batch encoding would start threads on cores allocated to other tasks.
        return pa.array(
            [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ],
            IDS,
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], IDS)


def make_worker_encoder_getter(
    spark: SparkSession, definition: str
) -> Callable[[], WordEncoder]:
    """Return a function that tasks call to get their worker's encoder, whose word cache is reused across tasks."""
    # Workers cache broadcast values between tasks. This broadcast is the size of the tokenizer file.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_worker_encoder() -> WordEncoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = WordEncoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_worker_encoder
