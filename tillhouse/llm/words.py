"""Word tokenization on ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order and dictionary-encoded as ``ids`` into ``vocabulary``."""

    ids: np.ndarray
    vocabulary: pa.Array
    per_text: np.ndarray
    text_index: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.bincount(self.text_index, word_values, len(self.per_text)).astype(
            np.int64
        )

    def first_in(self, group_index: np.ndarray) -> np.ndarray:
        """Flag each word's first occurrence in its group, such as its text."""
        return ~pd.Index(group_index * len(self.vocabulary) + self.ids).duplicated()

    def in_repeated_window(self, ngram_size: int) -> np.ndarray:
        """Flag the words of every n-gram of length ``ngram_size`` that occurs more than once in its text."""
        starts = np.flatnonzero(
            self.text_index[: 1 - ngram_size] == self.text_index[ngram_size - 1 :]
        )
        ngram_ids = self.text_index[starts]
        for offset in range(ngram_size):
            ngram_ids, _ = pd.factorize(
                ngram_ids * len(self.vocabulary) + self.ids[starts + offset]
            )
        duplicate_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        flags = np.zeros(len(self.ids), bool)
        for offset in range(ngram_size):
            flags[duplicate_starts + offset] = True
        return flags


def split_words(texts: pa.Array) -> Words:
    """Split ``texts`` into words on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    text_index = token_lists.value_parent_indices().to_numpy()[is_nonempty]
    word_counts = np.bincount(text_index, minlength=len(texts))
    return Words(
        encoded.indices.to_numpy(), encoded.dictionary, word_counts, text_index
    )


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
