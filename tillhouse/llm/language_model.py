"""Text scoring with a distributed, unpruned n-gram model that does not need to fit on a single machine.

The corpus is tokenized once and persisted in blocks of a few megabytes. For each n-gram length, every block sends its
distinct n-grams and their local training counts to shards partitioned by hash range. Each shard sums the counts and
returns the global totals for the n-grams each block requested. A single shuffle therefore handles both training and
lookup, and even the most frequent n-gram costs only one entry per block. Each block then uses the responses to build
and traverse the subset of the backoff automaton reachable from its texts.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.backoff import END, BackoffAutomaton, Smoothing, TokenStream
from tillhouse.llm.batches import slice_by_bytes
from tillhouse.llm.words import split_words
from tillhouse.operators.columns import ensure_min_parallelism
from tillhouse.scratch import new_scratch_path
from tillhouse.session import clone_session

BLOCK_BYTES = 6 * 2**20
SHARD_TOKENS = 1_000_000

_END_HASH = np.uint64(1)
_LARGE_COUNT = 255
_BLOCK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, hashes binary, tokens binary"
_COUNT_REQUEST_SCHEMA = (
    "block bigint, shard int, keys binary, counts binary, large_counts binary"
)
_COUNT_RESPONSE_SCHEMA = "block bigint, shard int, counts binary, large_counts binary, distinct_in_shard bigint"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, unigram_score double, score double, "
    "perplexity double"
)


def score_texts(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Train an n-gram model on the documents where ``training`` is true, then score all documents.

    Tokens are the ASCII-lowercased words plus an end token. Returns one row per document with ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10 probability under the
    unigram model (``unigram_score``) and the full model (``score``), and the per-token ``perplexity``.

    A null or empty text yields only the end token, a null ``training`` is treated as false, and rows are not
    deduplicated. With no training data, all tokens are unknown and scores are 0. N-grams are keyed by 64-bit hashes.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8("text").alias("text"),
        training.eqNullSafe(True).alias("training"),
    )
    blocks_path, total_tokens, train_tokens = _store_blocks(texts_df)
    shards = max(spark.sparkContext.defaultParallelism, total_tokens // SHARD_TOKENS)

    # Count the longest n-grams first so that the largest shuffle runs before any responses use disk space.
    responses = {
        length: _count_ngrams(spark, blocks_path, length, shards)
        for length in range(order, 0, -1)
    }
    distinct_tokens = responses[1].agg(F.sum("distinct_in_shard")).first()[0] or 0
    smoothing = Smoothing(train_tokens, distinct_tokens)

    responses_by_block = (
        reduce(DataFrame.unionByName, responses.values())
        .drop("distinct_in_shard")
        .groupBy("block")
    )
    cogrouped = (
        _read_blocks(spark, blocks_path).groupBy("block").cogroup(responses_by_block)
    )
    return cogrouped.applyInArrow(
        lambda block, counts: _score_block(block, counts, order, shards, smoothing),
        _SCORE_SCHEMA,
    )


def _store_blocks(df: DataFrame) -> tuple[str, int, int]:
    """Write blocks to shared storage for stability on retries. Return the path and total and training token counts."""
    path = new_scratch_path(df.sparkSession)
    observation = Observation()
    blocks_df = ensure_min_parallelism(df, ["doc_id"]).mapInArrow(
        partial(_tokenize, block_bytes=BLOCK_BYTES), _BLOCK_SCHEMA
    )
    length_exprs = {
        "tokens": "lengths",
        "training": "filter(lengths, (length, index) -> training[index])",
    }
    metrics = (
        F.expr(f"sum(aggregate({expr}, 0L, (a, b) -> a + b)) AS {name}")
        for name, expr in length_exprs.items()
    )
    indexed_df = blocks_df.withColumn("block", F.monotonically_increasing_id()).observe(
        observation, *metrics
    )
    indexed_df.write.parquet(path, compression="none")
    return path, observation.get["tokens"] or 0, observation.get["training"] or 0


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"block bigint, {_BLOCK_SCHEMA}").parquet(path)


def _count_ngrams(
    spark: SparkSession, blocks_path: str, length: int, shards: int
) -> DataFrame:
    """Materialize the count responses for one n-gram length, eagerly cleaning up the much larger request shuffle."""
    session = clone_session(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
    requests_df = _read_blocks(session, blocks_path).mapInArrow(
        partial(_build_count_requests, length=length, shards=shards),
        _COUNT_REQUEST_SCHEMA,
    )
    path = new_scratch_path(spark)
    requests_df.groupBy("shard").applyInArrow(
        _aggregate_count_requests, _COUNT_RESPONSE_SCHEMA
    ).write.parquet(path, compression="zstd")
    return (
        spark.read.schema(_COUNT_RESPONSE_SCHEMA)
        .parquet(path)
        .withColumn("length", F.lit(length))
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], block_bytes):
            docs = batch[row_slice]
            words = split_words(pc.ascii_lower(docs["text"]))
            tokens = np.insert(
                words.ids + 1, np.append(0, np.cumsum(words.per_text)), END
            ).astype("<i4")
            byte_planes = tokens.view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "doc_ids": _as_one_list(docs["doc_id"]),
                    "training": _as_one_list(docs["training"]),
                    "lengths": _as_one_list(words.per_text + 1),
                    "hashes": [
                        np.append(_END_HASH, words.vocabulary_hashes())
                        .astype("<u8")
                        .tobytes()
                    ],
                    "tokens": [zstandard.compress(byte_planes.tobytes(), 1)],
                }
            )


def _to_token_stream(block: pa.RecordBatch | pa.Table) -> TokenStream:
    byte_planes = np.frombuffer(
        zstandard.decompress(block["tokens"][0].as_py()), np.uint8
    ).reshape(4, -1)
    tokens = np.ascontiguousarray(byte_planes.T).view("<i4").ravel()
    return TokenStream(
        tokens,
        np.frombuffer(block["hashes"][0].as_py(), "<u8"),
        _flatten(block["lengths"]),
    )


def _as_one_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _flatten(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the slices of ``values`` between ``bounds`` as binary, which Spark copies in bulk instead of per element."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _unpack_values(packed: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def _pack_counts(counts: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """Pack each count into one byte, storing the few large counts in a separate overflow column."""
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT)
    return {
        "counts": _pack_values(np.minimum(counts, _LARGE_COUNT).astype("u1"), bounds),
        "large_counts": _pack_values(
            counts[large_indices].astype("<i8"), np.searchsorted(large_indices, bounds)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = _unpack_values(rows["counts"], "u1").astype(np.int64)
    counts[counts == _LARGE_COUNT] = _unpack_values(rows["large_counts"], "<i8")
    return counts


def _assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> 32) * shards >> 32).astype(np.min_scalar_type(shards))


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        stream = _to_token_stream(block)
        ngrams = stream.ngrams(length)
        is_training = np.repeat(_flatten(block["training"]), stream.lengths)
        keys = ngrams.keys[1:]
        counts = np.bincount(ngrams.which[1:][is_training], minlength=len(ngrams.keys))[
            1:
        ]
        shard_ids = _assign_shards(keys, shards)
        sort_indices = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[sort_indices].astype(np.int32)
        bounds = np.append(
            np.flatnonzero(np.diff(shard_ids, prepend=-1)), len(shard_ids)
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"][0], len(bounds) - 1),
                "shard": shard_ids[bounds[:-1]],
                "keys": _pack_values(
                    keys[sort_indices].astype("<u8", copy=False), bounds
                ),
                **_pack_counts(counts[sort_indices], bounds),
            }
        )


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    """Sum counts by key and return the totals in request order, so responses can omit the keys."""
    codes, _ = pd.factorize(_unpack_values(questions["keys"], "<u8"))
    totals = np.bincount(codes, _unpack_counts(questions))
    bounds = np.append(0, np.cumsum(pc.binary_length(questions["counts"])))
    distinct_counts = np.zeros(len(questions), np.int64)
    distinct_counts[0] = np.count_nonzero(totals)
    routing_cols = {"block": questions["block"], "shard": questions["shard"]}
    return pa.table(
        {
            **routing_cols,
            **_pack_counts(totals[codes], bounds),
            "distinct_in_shard": distinct_counts,
        }
    )


def _score_block(
    block: pa.Table, responses: pa.Table, order: int, shards: int, smoothing: Smoothing
) -> pa.Table:
    def get_training_counts(length: int, keys: np.ndarray) -> np.ndarray:
        shard_responses = responses.filter(
            pc.equal(responses["length"], length)
        ).sort_by("shard")
        counts = np.empty(len(keys), np.int64)
        counts[np.argsort(_assign_shards(keys, shards), kind="stable")] = (
            _unpack_counts(shard_responses)
        )
        return counts

    stream = _to_token_stream(block)
    automaton = BackoffAutomaton(stream, get_training_counts, order, smoothing)
    token_counts = automaton.token_counts
    score = stream.total(automaton.traverse(stream.tokens))
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": stream.lengths,
            "n_known": stream.total(np.sign(token_counts)[stream.tokens]),
            "train_tokens": np.full(len(score), smoothing.train_tokens),
            "unigram_score": stream.total(
                np.log10(smoothing.unigram(token_counts))[stream.tokens]
            ),
            "score": score,
            "perplexity": 10 ** (-score / stream.lengths),
        }
    )
