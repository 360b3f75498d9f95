"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import positions_in_runs, split_words

PASSAGE_WORDS = 64

# Character classes whose frequencies are used as features. All others, such as accented letters, share one extra class.
_CHAR_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'`",
    "-_/\\",
    "()[]{}",
    "<>=",
    "|",
    "#$%&*+@^~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_WORD_LENGTH_EDGES = (2, 3, 4, 6, 9, 13, 20)
_WORD_BUCKETS = 64
_NUM_LENGTH_REPETITION_FEATURES = 5

NUM_FEATURES = (
    3 * _NUM_CHAR_CLASSES
    + len(_WORD_LENGTH_EDGES)
    + 1
    + _WORD_BUCKETS
    + _NUM_LENGTH_REPETITION_FEATURES
)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` values in [0, 1] for each passage, and the passage count of each text.

    Each text is split evenly into the fewest passages of at most ``PASSAGE_WORDS`` words. A text without words yields
    one all-zero passage. The features are the relative frequencies of character classes (overall, word-initial and
    word-final), word lengths and hashed words, followed by passage length and repetition within the passage and text.
    """
    words = split_words(texts)
    passage_counts = np.maximum(1, -(-words.per_text // PASSAGE_WORDS))
    text_index = words.text_index
    passage_index = (np.cumsum(passage_counts) - passage_counts)[text_index]
    passage_index += (
        positions_in_runs(words.per_text)
        * passage_counts[text_index]
        // words.per_text[text_index]
    )
    passage_sizes = np.bincount(passage_index, minlength=passage_counts.sum())
    divisor = np.maximum(passage_sizes, 1)[:, None]

    def class_frequencies(classes: np.ndarray, num_classes: int) -> np.ndarray:
        return (
            np.bincount(
                passage_index * num_classes + classes,
                minlength=len(passage_sizes) * num_classes,
            ).reshape(-1, num_classes)
            / divisor
        )

    def flag_frequency(flags: np.ndarray) -> np.ndarray:
        return class_frequencies(flags, 2)[:, 1]

    lengths = pc.binary_length(words.vocabulary).to_numpy()
    ends = np.cumsum(lengths)
    byte_classes = _classify_bytes(words.vocabulary)
    class_counts = np.bincount(
        np.arange(len(ends)).repeat(lengths) * _NUM_CHAR_CLASSES + byte_classes,
        minlength=len(ends) * _NUM_CHAR_CLASSES,
    )
    counts_by_class = class_counts.reshape(-1, _NUM_CHAR_CLASSES).T.astype(
        np.float64, order="C"
    )
    char_counts = np.column_stack(
        [
            np.bincount(passage_index, counts[words.ids], len(passage_sizes))
            for counts in counts_by_class
        ]
    )

    features = np.column_stack(
        [
            char_counts / np.maximum(char_counts.sum(axis=1, keepdims=True), 1),
            class_frequencies(
                byte_classes[ends - lengths][words.ids], _NUM_CHAR_CLASSES
            ),
            class_frequencies(byte_classes[ends - 1][words.ids], _NUM_CHAR_CLASSES),
            class_frequencies(
                np.digitize(lengths, _WORD_LENGTH_EDGES)[words.ids],
                len(_WORD_LENGTH_EDGES) + 1,
            ),
            class_frequencies(
                (words.vocabulary_hashes() % _WORD_BUCKETS).astype(np.uint8)[words.ids],
                _WORD_BUCKETS,
            ),
            passage_sizes / PASSAGE_WORDS,
            flag_frequency(~words.first_in(passage_index)),
            flag_frequency(~words.first_in(text_index)),
            flag_frequency(words.in_repeated_window(3)),
            flag_frequency(
                (np.diff(words.ids, prepend=-1) == 0)
                & (np.diff(text_index, prepend=-1) == 0)
            ),
        ]
    )
    return features.astype(np.float32), passage_counts


def _classify_bytes(words: pa.Array) -> np.ndarray:
    lookup_table = np.full(256, len(_CHAR_CLASSES), np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES):
        lookup_table[list(chars.encode())] = class_id
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return lookup_table[np.frombuffer(b"".join(word_bytes), np.uint8)]
