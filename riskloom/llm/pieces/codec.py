"""Column functions that encode text to SentencePiece token ids and decode it back. Neither requires a shuffle."""

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.pieces.lattice import Segmenter
from riskloom.llm.pieces.vocabulary import WORD_BOUNDARY_MARKER, parse_model
from riskloom.llm.texts import as_text, limit_arrow_batch_size

MODEL_FILE = "piece_bpe_32k.model"

# Chunk sizes: text bytes per word deduplication pass, distinct-word bytes per suffix array, and ids per decode pass.
_TEXT_BYTES = 2**22
_INDEX_BYTES = 2**18
_DECODE_CHUNK_IDS = 2**20

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def default_model_path() -> str:
    """Return the model path in the local directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"give a model's path, or set TOKENIZER_DIR to the folder that holds {MODEL_FILE}"
        )
    return f"file:{Path(os.environ['TOKENIZER_DIR'], MODEL_FILE).absolute()}"


class PieceCodec:
    """Tokenizer for a byte-fallback model loaded from any Spark-readable path. Token ids match SentencePiece's.

    Rows are processed independently, so duplicate rows get identical results and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        content = (
            spark.read.format("binaryFile")
            .load(model_path or default_model_path())
            .first()
            .content
        )
        # The vocabulary is serialised with each task: a few hundred bytes per piece, regardless of corpus size.
        self._vocabulary = parse_model(bytes(content))
        limit_arrow_batch_size(spark)

    def with_tokens(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize ``text`` into ``token_ids`` and ``n_tokens``, overwriting those columns if they exist."""
        encoded_df = docs_df.withColumn("token_ids", self.encode("text"))
        return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation.

        Null or empty text gives an empty array. Control token strings are encoded as plain text.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            segmenter = Segmenter(vocabulary)
            for texts in batches:
                yield from encode_in_chunks(texts, segmenter)

        return encode_pieces(F.make_valid_utf8(as_text(text)))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to the original text, except that literal word boundary markers become spaces.

        Null, control and out-of-range ids are skipped, and a null array decodes to an empty string. Each invalid
        UTF-8 byte is replaced with U+FFFD.
        """
        surfaces = self._vocabulary.surfaces
        has_dummy_prefix = self._vocabulary.add_dummy_prefix

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return decode_texts(id_lists, surfaces, has_dummy_prefix)

        return decode_pieces(token_ids)


def encode_in_chunks(texts: pa.Array, segmenter: Segmenter) -> Iterator[pa.ListArray]:
    """Yield the token ids for a batch of texts, encoding a few megabytes at a time."""
    for chunk in _chunk_by_size(texts, pc.binary_length(texts), _TEXT_BYTES):
        yield _encode_chunk(chunk, segmenter)
        # Python workers are reused across tasks and would otherwise retain the memory Arrow has freed.
        pa.default_memory_pool().release_unused()


def decode_texts(
    id_lists: pa.ListArray, surfaces: list[bytes], has_dummy_prefix: bool
) -> pa.Array:
    """Decode a batch of token id lists to strings."""
    surface_lookup = pa.array([*surfaces, b""], pa.binary())

    def decode_chunk(chunk: pa.ListArray) -> pa.Array:
        ids = chunk.flatten().fill_null(-1).to_numpy()
        piece_bytes = surface_lookup.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, len(surfaces))
        )
        offsets = _sizes_to_offsets(pc.list_value_length(chunk)).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, piece_bytes), b"")
        return pa.array(
            [_as_text(data, has_dummy_prefix) for data in joined.to_pylist()],
            pa.string(),
        )

    chunks = _chunk_by_size(id_lists, pc.list_value_length(id_lists), _DECODE_CHUNK_IDS)
    return pa.chunked_array(
        [decode_chunk(chunk) for chunk in chunks], pa.string()
    ).combine_chunks()


def _encode_chunk(texts: pa.Array, segmenter: Segmenter) -> pa.ListArray:
    """Encode a chunk of texts. Pieces never cross word boundaries, so only distinct words need to be indexed."""
    words, word_offsets = _words(texts, segmenter.vocabulary.add_dummy_prefix)
    chunks = _chunk_by_size(
        words.dictionary, pc.binary_length(words.dictionary), _INDEX_BYTES
    )
    encoded_dictionary = pa.chunked_array(
        [segmenter.encode(chunk) for chunk in chunks], pa.list_(pa.int32())
    ).combine_chunks()
    encoded_words = encoded_dictionary.take(words.indices)
    return pa.ListArray.from_arrays(
        encoded_words.offsets.take(word_offsets), encoded_words.values
    )


def _words(
    texts: pa.Array, add_dummy_prefix: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts, with leading spaces, and each text's offset into them."""
    prefix = " " * add_dummy_prefix
    text_bytes = [
        f"{prefix}{text}".replace(WORD_BOUNDARY_MARKER, " ").encode() if text else b""
        for text in texts.to_pylist()
    ]
    text_offsets = np.cumsum([0, *map(len, text_bytes)])
    data = b"".join(text_bytes)
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_word_start[1:-1])
    is_word_start[text_offsets] = True
    offsets = np.flatnonzero(is_word_start)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return words.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def _as_text(data: bytes, has_dummy_prefix: bool) -> str:
    try:
        text = data.decode()
    except UnicodeDecodeError:
        text = data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
    return text.removeprefix(WORD_BOUNDARY_MARKER * has_dummy_prefix).replace(
        WORD_BOUNDARY_MARKER, " "
    )


def _sizes_to_offsets(sizes: pa.Array) -> np.ndarray:
    return np.insert(np.cumsum(sizes.fill_null(0).to_numpy()), 0, 0)


def _chunk_by_size(
    items: pa.Array, sizes: pa.Array, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive chunks, each exceeding ``target_size`` by at most the size of its last item."""
    starts = np.flatnonzero(
        np.diff(_sizes_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    for start, end in pairwise([*starts, len(items)]):
        yield items[start:end]
