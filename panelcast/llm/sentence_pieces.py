"""Encode text as SentencePiece ids and decode it back.

The ``sentencepiece`` library only loads the model file and applies its normalization rules;
``piece_lattice`` does the segmentation. Unigram and BPE models without user-defined symbols are
supported. Encoding and decoding both work row by row, without a shuffle.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from panelcast.llm.batches import map_batches, utf8_bytes
from panelcast.llm.piece_lattice import PieceLattice
from panelcast.llm.word_cache import WordCache

SPACE_MARKER = "\u2581"

# These bytes never occur in UTF-8, so decoding uses them as space marker and control id sentinels.
_MARKER_BYTE = b"\xff"
_CONTROL_BYTE = b"\xfe"
_INVALID_BYTE = b"\xfd"
# Replacements for undecodable bytes, keyed by their surrogateescape code points.
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd") | {
    0xDC00 + ord(_CONTROL_BYTE): None
}


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Detect BPE by trying unigram-only n-best encoding, as the library exposes no model type."""
    try:
        processor.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
    return False


def _build_byte_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of whether text can be split between each pair of bytes.

    A split is safe at a character boundary if no piece contains the byte pair, which holds at most
    word boundaries. The parts can then be encoded independently. Space markers are represented as
    plain spaces here.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    joined = b"\xff".join(piece.replace(SPACE_MARKER, " ").encode() for piece in pieces)
    piece_bytes = np.frombuffer(joined, np.uint8)
    can_split[piece_bytes[:-1], piece_bytes[1:]] = False
    return can_split


class _Encoder:
    """Encodes text as piece ids, caching the ids of frequent words."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ids = {
            processor.id_to_piece(piece_id): piece_id
            for piece_id in range(len(processor))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        scores = {
            piece: processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._lattice = PieceLattice(scores, _is_bpe_model(processor))
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._has_bytes = processor.is_byte(self._byte_ids[0])
        self._may_cut = _build_byte_split_table(scores)
        self._cache = WordCache(self._encode_word)

    def encode(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        raw = (text.decode(errors="replace") for text in texts.to_pylist())
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARKER, " ").encode()
            for text in raw
        ]
        id_lists = [
            np.frombuffer(ids, "<i4")
            for ids in self._cache.encode(normalized, self._may_cut)
        ]
        return id_lists if self._has_bytes else list(map(self._merge_unknown, id_lists))

    def _merge_unknown(self, ids: np.ndarray) -> np.ndarray:
        """Collapse consecutive unknown ids into one."""
        return ids[(ids != self._processor.unk_id()) | (np.diff(ids, prepend=-1) != 0)]

    def _encode_word(self, word_bytes: bytes) -> bytes:
        word = word_bytes.decode().replace(" ", SPACE_MARKER)
        alphabet = self._lattice.alphabet
        if alphabet.issuperset(word):
            ids = self._known(word)
        else:
            ids = []
            for is_known, chars in groupby(word, alphabet.__contains__):
                ids += (self._known if is_known else self._unknown)("".join(chars))
        return struct.pack(f"<{len(ids)}i", *ids)

    def _known(self, text: str) -> list[int]:
        return [self._ids[piece] for piece in self._lattice.segment(text)]

    def _unknown(self, text: str) -> list[int]:
        if self._has_bytes:
            return [self._byte_ids[byte] for byte in text.encode()]
        return [self._processor.unk_id()]


class _Decoder:
    """Decodes piece ids by concatenating the bytes of their surface forms."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)

        def id_to_bytes(piece_id: int) -> bytes:
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte = bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
                return _INVALID_BYTE if byte in (_MARKER_BYTE, _CONTROL_BYTE) else byte
            if processor.is_control(piece_id):
                return _CONTROL_BYTE
            if processor.is_unknown(piece_id):
                return processor.decode([piece_id]).encode()
            return piece.encode().replace(SPACE_MARKER.encode(), _MARKER_BYTE)

        self._surfaces = pa.array(
            [id_to_bytes(piece_id) for piece_id in range(len(processor))]
        )
        self._unknown = pa.scalar(processor.unk_id(), pa.int32())
        self._added_prefix = (
            _MARKER_BYTE if processor.normalize("a").startswith(SPACE_MARKER) else b""
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._surfaces)))
        surfaces = self._surfaces.take(
            pc.if_else(in_vocab.fill_null(False), ids, self._unknown)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, surfaces), b""
        ).to_pylist()
        return pc.if_else(
            id_lists.is_valid(), pa.array(map(self._text, joined), pa.string()), None
        )

    def _text(self, joined: bytes) -> str:
        text = joined.strip(_CONTROL_BYTE).removeprefix(self._added_prefix)
        text = text.replace(_MARKER_BYTE, b" ")
        try:
            return text.decode()
        except UnicodeDecodeError:
            return text.decode(errors="surrogateescape").translate(
                _SURROGATE_REPLACEMENTS
            )


# Each Python worker builds these once and reuses them across tasks.
_get_encoder = lru_cache(maxsize=1)(_Encoder)
_get_decoder = lru_cache(maxsize=1)(_Decoder)


@dataclass(frozen=True)
class SentencePieces:
    """A SentencePiece model, serialized with the tasks so executors do not need the model file."""

    model: bytes = field(repr=False)

    @classmethod
    def load(cls, path: str | Path) -> "SentencePieces":
        return cls(Path(path).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``text`` into a ``piece_ids`` column. Null or empty text yields an empty array.

        Out-of-vocabulary characters use byte fallback if available, otherwise the unknown id.
        """
        return map_batches(
            docs, "piece_ids", pa.list_(pa.int32()), self._encode_batch, utf8_bytes()
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``piece_ids`` into a ``decoded`` text column. A null array yields null.

        Control ids are dropped, null and out-of-range ids decode to the model's unknown token, and
        each invalid byte becomes U+FFFD. SentencePiece represents spaces as U+2581, so that
        character decodes to a space.
        """
        ids = F.col("piece_ids").try_cast("array<int>")
        return map_batches(df, "decoded", pa.string(), self._decode_batch, ids)

    def _encode_batch(self, texts: pa.BinaryArray) -> list[np.ndarray]:
        return _get_encoder(self.model).encode(texts)

    def _decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        return _get_decoder(self.model).decode(id_lists)
