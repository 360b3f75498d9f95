"""SentencePiece encoding and decoding. Each task segments a distinct word only once per batch of a few megabytes."""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import with_text_columns
from tillhouse.llm.segmentation import Segmenter

# The symbol SentencePiece uses to represent a space.
_WORD_BOUNDARY_MARKER = "▁"


def encode_pieces(docs: DataFrame, model_file: str, verify: bool = False) -> DataFrame:
    """Tokenize each full text with a unigram or BPE model, adding ``token_ids`` and their count ``n_tokens``.

    The ids match those of the SentencePiece library, which is used only to load the model and normalize text. With
    ``verify``, the ids are decoded and ``round_trip`` indicates whether the result equals the input. It is false when
    the model's normalization changes the text or the text contains U+2581, which decodes to a space.

    An empty text has no tokens. A null text has null ids and 0 tokens, and decodes to null.
    """
    model_proto = Path(model_file).read_bytes()

    def make_encoder():
        codec = PieceCodec(model_proto)

        def encode(texts: pa.Array) -> dict:
            ids = codec.encode(texts)
            columns = {
                "token_ids": ids,
                "n_tokens": pc.list_value_length(ids).fill_null(0),
            }
            if verify:
                columns["round_trip"] = pc.equal(codec.decode(ids), texts).fill_null(
                    True
                )
            return columns

        return encode

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return with_text_columns(docs, schema, make_encoder)


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    Null ``token_ids`` decode to null. Control tokens produce no output, a null or out-of-vocabulary id is treated as
    the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    model_proto = Path(model_file).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(PieceCodec(model_proto).decode, batches)

    return encoded_df.withColumn("text", decode("token_ids"))


class PieceCodec:
    """Encodes and decodes Arrow arrays with a serialized model. Internally, the word boundary marker is a space."""

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        self._ids = {}
        self._byte_ids = {}
        piece_bytes = []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_WORD_BOUNDARY_MARKER, " ")
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                piece_bytes.append(bytes.fromhex(piece[3:-1]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                piece_bytes.append(processor.decode([piece_id]).encode())
            else:
                self._ids[piece] = piece_id
                piece_bytes.append(piece.encode())

        # Byte pairs that must not be split across words because they occur within a piece or a UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._joined[pair] = True

        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._adds_mark = processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER)
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        # A BPE model scores its pieces by their rank, and a unigram model by their log probability.
        self._segmenter = Segmenter(
            scores, by_merges=all(score.is_integer() for score in scores.values())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, text_offsets = self._marked_words(texts)
        encoded_words = words.dictionary_encode()
        sort_indices = pc.sort_indices(encoded_words.dictionary)
        segmentations = self._segmenter.segment(
            encoded_words.dictionary.take(sort_indices).to_numpy(zero_copy_only=False)
        )
        sorted_ids = self._as_ids(
            pa.array(segmentations, pa.list_(pa.string()), size=len(sort_indices))
        )
        ids_per_word = sorted_ids.take(
            pc.inverse_permutation(sort_indices.cast(pa.int64()))
        ).take(encoded_words.indices)
        ids = ids_per_word.values.to_numpy()
        offsets = ids_per_word.offsets.to_numpy()[text_offsets]
        if not self._byte_ids:
            ids, offsets = self._without_unknown_runs(ids, offsets)
        return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._processor.unk_id()
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        )
        piece_bytes = pa.LargeListArray.from_arrays(
            offsets, self._spellings.take(valid_ids)
        )
        text_bytes = pc.binary_join(
            piece_bytes, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        dummy_prefix = b" " if self._adds_mark else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in text_bytes
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(token_ids.is_null()))

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split texts at boundaries no piece can span. Return the words and each text's first word index."""
        normalized = [
            self._processor.normalize(text or "")
            .replace(_WORD_BOUNDARY_MARKER, " ")
            .encode()
            for text in texts.to_pylist()
        ]
        text_starts = np.cumsum([0, *map(len, normalized)])
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        return words, np.searchsorted(word_starts, text_starts)

    def _as_ids(self, segmentations: pa.ListArray) -> pa.ListArray:
        pieces = segmentations.values.dictionary_encode()
        ids = pa.array(
            list(map(self._piece_ids, pieces.dictionary.to_pylist())),
            pa.list_(pa.int32()),
        )
        ids_per_piece = ids.take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(segmentations.offsets), ids_per_piece.values
        )

    def _piece_ids(self, piece: str) -> list[int]:
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self._processor.unk_id()]
        )

    def _without_unknown_runs(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown tokens within each text into one."""
        is_unknown = ids == self._processor.unk_id()
        repeat_indices = np.setdiff1d(
            1 + np.flatnonzero(is_unknown[1:] & is_unknown[:-1]), offsets
        )
        return np.delete(ids, repeat_indices), (
            offsets - np.searchsorted(repeat_indices, offsets)
        ).astype(np.int32)
