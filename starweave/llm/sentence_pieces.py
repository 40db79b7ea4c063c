"""Encode documents as SentencePiece token ids and decode them back, without a shuffle.

An Aho-Corasick automaton over the model's pieces drives one Viterbi pass over each text; see
`piece_automaton` and `piece_model`. The ids match those produced by the sentencepiece library.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, transform

from starweave.llm.frames import select_texts
from starweave.llm.piece_model import PieceModel
from starweave.llm.tasks import map_rows

MAX_MODEL_BYTES = 64 << 20

# Target size, in characters, of a batch of texts to encode.
_BATCH_CHARS = 1 << 20


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `token_ids`, `n_tokens` and `round_trip`.

    `model` is the content of a model file. A null or empty text has no ids. `round_trip` is true if
    the ids decode to the original text. It is false if the model normalises the text, has no piece
    for a character, or finds its own whitespace marker in the input. Very long texts are encoded in
    full, in linear time and memory, even if they contain no spaces.
    """
    broadcast_model = _broadcast_model(docs.sparkSession, model)

    def encode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = PieceModel(broadcast_model.value)
        for batch in _batch_by_chars(rows):
            encoded = tokenizer.encode([text for _, text in batch])
            for (doc_id, text), ids in zip(batch, encoded, strict=True):
                yield doc_id, ids, len(ids), tokenizer.decode(ids) == text

    schema = "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean"
    return map_rows(select_texts(docs), encode_partition, schema)


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode rows of `doc_id` and `token_ids` into `doc_id` and `text`.

    A null or empty list decodes to an empty text. Null and out-of-vocabulary ids decode to the
    unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = _broadcast_model(encoded.sparkSession, model)

    def decode_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        tokenizer = PieceModel(broadcast_model.value)
        return ((doc_id, tokenizer.decode(ids or [])) for doc_id, ids in rows)

    ids = transform("token_ids", lambda token: coalesce(token, lit(-1)))
    df = encoded.select(col("doc_id").cast("long"), ids.alias("token_ids"))
    return map_rows(df, decode_partition, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model: bytes) -> Broadcast:
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(
            f"the model has {len(model)} bytes; at most {MAX_MODEL_BYTES} are allowed"
        )
    return spark.sparkContext.broadcast(model)


def _batch_by_chars(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row[1]) + 16
        if size >= _BATCH_CHARS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
