"""SentencePiece encoding and decoding of whole documents, in one scan without a shuffle.

Token ids match the SentencePiece library, with one exception that makes the round trip lossless:
a literal U+2581 in a text is encoded as its bytes, whereas the library would turn it into a space.
"""

from __future__ import annotations

from array import array
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from turnout.llm.columns import sanitize_utf8, with_computed_columns
from turnout.llm.piece_model import NORMAL, PieceModel
from turnout.llm.viterbi import Segmenter

_SLICE_BYTES = 2**22

# A task clears its segmentation cache once the total length of the cached words exceeds this.
_CACHED_CHARACTERS = 5_000_000


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trip` (whether the ids decode to the original text).

    The round trip always succeeds if the model has byte fallback. All three columns are null for
    null text, and empty text has no tokens. Texts and words are never truncated, and identical
    texts get identical ids. Existing columns with these names are overwritten. Empty input returns
    an empty result.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = encoder.encode(texts)
        is_lossless = pc.equal(decoder.decode(ids), texts.cast(pa.binary()))
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths(),
            "round_trip": is_lossless,
        }

    schema = "token_ids array<int>, n_tokens int, round_trip boolean"
    return with_computed_columns(
        docs, sanitize_utf8(), encode_batch, schema, _SLICE_BYTES
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column, which is null where `token_ids` is null.

    Control ids produce no output. Null ids, unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = Decoder(model)
    ids = col("token_ids").try_cast("array<int>")
    decoded = with_computed_columns(
        df, ids, lambda batch: {"text": decoder.decode(batch)}, "text binary"
    )
    return decoded.withColumn("text", sanitize_utf8())


class Encoder:
    """Encodes arrays of texts, segmenting each distinct word once.

    A word boundary falls between any two bytes that are never adjacent within a piece. No token can
    span such a boundary, so the optimal segmentation of a text is the concatenation of the optimal
    segmentations of its words.
    """

    def __init__(self, model: PieceModel) -> None:
        self.segmenter = Segmenter(model)
        self.prefix = " " if model.leading_space else ""
        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = (
            False  # Never split before a UTF-8 continuation byte.
        )
        for piece in model.ids_of_kind(NORMAL):
            for pair in pairwise(piece.encode()):
                self.may_cut[pair] = False
        self.cache: dict[str, bytes] = {}
        self.cached_characters = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        filled = texts.cast(pa.string()).fill_null("")
        prefixes = pc.if_else(pc.equal(filled, ""), "", self.prefix)
        text_offsets, data = _to_offsets_and_bytes(
            pc.binary_join_element_wise(prefixes, filled, "")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = (
            _to_binary_array(word_offsets, data).view(pa.string()).dictionary_encode()
        )
        packed_ids = pa.array(
            self._packed_ids(words.dictionary.to_pylist()), pa.binary()
        )
        byte_offsets, ids = _to_offsets_and_bytes(packed_ids.take(words.indices))
        token_offsets = byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            token_offsets, ids.view(np.int32), mask=texts.is_null()
        )

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids packed as 32-bit integers."""
        if self.cached_characters > _CACHED_CHARACTERS:
            self.cache, self.cached_characters = {}, 0
        uncached = sorted(word for word in words if word not in self.cache)
        for word, ids in zip(uncached, self.segmenter.encode(uncached)):
            self.cache[word] = array("i", ids).tobytes()
        self.cached_characters += sum(map(len, uncached))
        return [self.cache[word] for word in words]


class Decoder:
    """Decodes lists of token ids into the bytes of their texts."""

    def __init__(self, model: PieceModel) -> None:
        self.surfaces = pa.array([*model.surfaces(), "�".encode()], pa.binary())
        self.leading_space = model.leading_space

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.surfaces) - 1
        byte_offsets, data = _to_offsets_and_bytes(
            self.surfaces.take(np.minimum(ids.view(np.uint32), unknown_id))
        )
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = _to_binary_array(
            byte_offsets[np.concatenate([[0], np.cumsum(token_counts)])], data
        )
        if self.leading_space:
            trimmed = pc.binary_replace_slice(texts, 0, 1, "")
            texts = pc.if_else(pc.starts_with(texts, " "), trimmed, texts)
        return pc.if_else(id_lists.is_valid(), texts, None)


def _to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(values) + 1)
    return offsets, np.frombuffer(data, np.uint8, offsets[-1])


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
