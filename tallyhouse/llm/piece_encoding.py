"""Encode texts to SentencePiece token ids and decode them back.

Each task normalises its texts, which marks the start of every word, then segments each distinct
word in a large chunk once, using the shared-prefix search in ``piece_lattice``. No shuffle is
needed. The ``sentencepiece`` package provides the vocabulary and normaliser but is not used for
segmentation.
"""

from array import array
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.piece_lattice import PieceLattice
from tallyhouse.llm.texts import (
    to_byte_buffer,
    to_list_array,
    to_string_array,
    counts_to_offsets,
    iter_chunks,
    to_code_points,
    sanitize_utf8,
)

WORD_BOUNDARY_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
# Large chunks have fewer distinct words per byte, and those words share longer prefixes.
TRIE_BYTES = 8 * 1024 * 1024


class SentencePieceModel:
    """Tokenizer loaded from a unigram or BPE model file. User-defined symbols are not supported."""

    def __init__(self, path: str):
        self._processor = processor = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces, byte_ids, surfaces = {}, [], []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes([len(byte_ids)]))
                byte_ids.append(piece_id)
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_SURFACE.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                if not processor.is_unused(piece_id):
                    pieces[piece] = piece_id, processor.get_score(piece_id)
        # BPE scores are integer merge ranks; unigram log-probabilities are never all integers.
        is_bpe = all(score.is_integer() for _, score in pieces.values())
        self._lattice = PieceLattice(pieces, is_bpe, processor.unk_id(), byte_ids)
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opening = (
            b" " if processor.normalize("a").startswith(WORD_BOUNDARY_MARKER) else b""
        )

        bigrams = [piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)]
        alphabet, char_idx = np.unique(
            to_code_points("".join(bigrams)), return_inverse=True
        )
        self._letter_number = np.full(
            alphabet.max(initial=0) + 2, len(alphabet), np.int32
        )
        self._letter_number[alphabet] = np.arange(len(alphabet))
        self._adjacent = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._adjacent[char_idx[::2], char_idx[1::2]] = True

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalise and pre-tokenize the texts, returning the words and each text's word offset.

        Texts are split between any two characters that are not adjacent in any piece, since no
        segmentation can span them. This happens before a word boundary marker, and usually around
        punctuation and line breaks.
        """
        normalized = self._processor.normalize(texts.to_pylist())
        concatenated = "".join(normalized)
        text_offsets = counts_to_offsets([len(text) for text in normalized])
        char_idx = self._letter_number.take(to_code_points(concatenated), mode="clip")
        boundaries = np.ones(len(concatenated) + 1, bool)
        boundaries[1:-1] = ~self._adjacent.take(
            char_idx[:-1] * len(self._adjacent) + char_idx[1:]
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        data = concatenated.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10)
        return to_string_array(data, byte_offsets[boundaries]), np.searchsorted(
            boundaries, text_offsets
        )

    def _spellings(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word. The words must be distinct."""
        order = pc.sort_indices(words)
        ids, offsets = array("i"), array("i", [0])
        for path in self._lattice.segment(words.take(order).to_pylist()):
            ids.fromlist(path)
            offsets.append(len(ids))
        return to_list_array(np.asarray(ids), np.asarray(offsets)).take(
            pc.sort_indices(order)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. ``texts`` must be non-empty and contain no nulls."""
        pretokenized = (self._marked_words(texts[rows]) for rows in iter_chunks(texts))
        words, text_offsets = zip(*pretokenized, strict=True)
        chunk_offsets = counts_to_offsets([len(chunk) for chunk in words])
        words = pa.chunked_array(words).dictionary_encode().combine_chunks()
        word_tokens = self._spellings(words.dictionary)
        word_idx = words.indices
        chunks = zip(pairwise(chunk_offsets), text_offsets, strict=True)
        return pa.concat_arrays(
            [
                self._joined(word_tokens.take(word_idx[start:end]), offsets)
                for (start, end), offsets in chunks
            ]
        )

    def _joined(
        self, word_tokens: pa.ListArray, text_offsets: np.ndarray
    ) -> pa.ListArray:
        """Concatenate the token ids of consecutive words into one list per text."""
        ids = word_tokens.values.to_numpy()
        offsets = word_tokens.offsets.to_numpy()[text_offsets]
        # Without byte fallback, a run of unknown characters collapses into one unknown token.
        unk_positions = np.flatnonzero(ids == self._processor.unk_id())
        repeated_unks = np.setdiff1d(
            unk_positions[1:][np.diff(unk_positions) == 1], offsets
        )
        return to_list_array(
            np.delete(ids, repeated_unks),
            offsets - np.searchsorted(repeated_unks, offsets),
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._processor.unk_id()
        )
        data, offsets = to_byte_buffer(self._surfaces.take(ids))
        offsets = offsets[
            counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = (
            data[start:end].removeprefix(self._opening)
            for start, end in pairwise(offsets)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _encode_batch(
    documents: pa.RecordBatch, model: SentencePieceModel
) -> pa.RecordBatch:
    texts = documents["text"].fill_null("")
    ids = model.encode(sanitize_utf8(texts))
    is_lossless = [
        pc.equal(model.decode(ids[rows]), texts[rows]) for rows in iter_chunks(texts)
    ]
    return pa.record_batch(
        {
            "doc_id": documents["doc_id"],
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "lossless": pa.concat_arrays(is_lossless),
        }
    )


def encode_documents(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Tokenize every row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``lossless``.

    No BOS or EOS token is added, and a null or empty text has no tokens. ``lossless`` is true if
    decoding reproduces the text; it can be false because a model may normalise texts and treats a
    literal word boundary marker as a space. Ties between segmentations go to the longer last piece.
    Encoding depends only on the text, so null and duplicate ids have no effect.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Token ids take more memory than their texts, so yield one chunk at a time.
        for batch in batches:
            for rows in iter_chunks(batch["text"], TRIE_BYTES):
                yield _encode_batch(batch[rows], model)
                pa.default_memory_pool().release_unused()

    input_df = documents.select(col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, token_ids array<int>, n_tokens bigint, lossless boolean"
    return input_df.mapInArrow(encode_partition, schema)


def decode_documents(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Decode the ``token_ids`` of every row, returning ``doc_id`` and ``text``.

    A null list decodes to an empty string, and control tokens are skipped. Null and
    out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return model.decode(token_ids)

    return encoded.select(
        "doc_id", arrow_udf(decode_batch, "string")("token_ids").alias("text")
    )
