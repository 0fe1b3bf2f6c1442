"""Exact encoding and decoding of texts with a SentencePiece model.

Pieces never hold a word marker behind another character, so a text can be cut before each marked
word. Every distinct word is segmented once per Python worker and its ids are joined back by
position. Ids travel as little-endian unsigned 32-bit numbers in a binary column, the layout of
token files, at four bytes an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from wirelake.llm.tokens import PieceTokenizer, byte_slices, tokenizer_path


def binary_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ids of each text, ``ids[bounds[i]:bounds[i + 1]]``, as a binary value."""
    places, data = pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, places, data])


def encode_texts(documents: DataFrame, model: str, text: str = "text", ids: str = "ids", ends: bool = True) -> DataFrame:
    """Replace column ``text`` by ``ids``, the ids that the model gives the whole text.

    ``model`` is the path of a model file of type BPE that every executor can open; a model whose
    pieces hold line feeds is refused. With ``ends`` the ids of the begin and end of a text enclose
    them. A null text counts as empty. Other columns and repeated rows stay as they are; a column that
    is called like ``ids`` is replaced. A text of any length is encoded whole, in memory in proportion to it.
    """
    kept = [c for c in documents.columns if c not in (text, ids)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceTokenizer.of(model)
        begin, end = encoder.model.bos_id(), encoder.model.eos_id()
        for batch in batches:
            for row, data, bounds in byte_slices(batch["marked"]):
                found, at = encoder.encode(data, bounds)
                if ends:
                    found = np.insert(found, np.repeat(at, 2)[1:-1], np.tile([begin, end], len(at) - 1))
                    at = at + 2 * np.arange(len(at))
                others = [batch[c].slice(row, len(at) - 1) for c in kept]
                yield pa.RecordBatch.from_arrays([*others, binary_ids(found, at)], [*kept, ids])

    marked = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text)))  # the model puts a blank before each text
    schema = StructType([documents.schema[c] for c in kept]).add(ids, BinaryType())
    return documents.select(*kept, marked.alias("marked")).mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add column ``text``, what the model decodes from ``ids``; null where the ids are null."""
    kept = [c for c in encoded.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceTokenizer.of(model).model
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                texts = [v.is_valid and decoder.decode(np.frombuffer(v.as_buffer(), "<u4").tolist()) for v in some[ids]]
                decoded = pa.array([t if v.is_valid else None for t, v in zip(texts, some[ids], strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([*(some[c] for c in kept), decoded], [*kept, text])

    schema = StructType([encoded.schema[c] for c in kept]).add(text, StringType())
    return encoded.select(*kept).mapInArrow(run, schema)


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the text decoded from them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = tokenizer_path("piece_bpe_32k.model")
    return decode_ids(encode_texts(documents, model), model).select(
        F.col("doc_id").cast("long"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
