"""Seekable token file format: one Zstandard frame per document, followed by a seek table.

Files follow the Zstandard seekable format specification, so any decoder can decompress a whole
file into raw token ids. All integers are little-endian.

1. One frame per document, containing its token ids as 2- or 4-byte unsigned integers.
2. The index, in a skippable frame: a checksum of the rest of the index (4 bytes), the bytes per
   token id (1), then each document's id (8) and non-null flag (1).
3. The seek table, in a skippable frame: for each preceding frame, the compressed size, the
   decompressed size and the low 32 bits of the content's XXH64 (4 bytes each); then the frame
   count (4), the checksum flag (1) and a magic number (4).
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and the checksum flag of the seekable format.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_CHECKSUM = struct.Struct("<I")
_FRAME_DTYPE = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])

_READ_BYTES = 1 << 20


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class TokenFileWriter:
    """Appends documents to a stream, using ``id_bytes`` bytes per token id."""

    def __init__(self, stream: BinaryIO, id_bytes: int, compression_level: int = 3):
        self.doc_ids: list[int | None] = []
        self.tokens = 0
        self._stream = stream
        self._id_bytes = id_bytes
        self._compressor = zstandard.ZstdCompressor(compression_level)
        self._frames: list[tuple[int, int, int]] = []

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(content), content)
        self.doc_ids.append(doc_id)
        self.tokens += len(token_ids)

    def finish(self) -> None:
        """Write the index and the seek table. A file without them cannot be opened."""
        documents = [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids]
        index = bytes([self._id_bytes]) + np.array(documents, _DOCUMENT_DTYPE).tobytes()
        self._write_frame(
            _pack_skippable_frame(
                _INDEX_MAGIC, _CHECKSUM.pack(_checksum(index)) + index
            ),
            b"",
        )
        seek_table = np.array(self._frames, _FRAME_DTYPE).tobytes()
        footer = _FOOTER.pack(len(self._frames), _CHECKSUM_FLAG, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._frames.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Loads a file's seek table and index eagerly, and reads documents on demand.

    ``doc_ids`` and ``starts`` (each document's token offset in the file) are indexed by frame.
    """

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._frames = self._read_seek_table()
        self._offsets = np.cumulative_sum(
            self._frames["stored"], dtype=int, include_initial=True
        )

        index_frame = file.read_at(self._frames["stored"][-1], self._offsets[-2])
        content = index_frame[_SKIPPABLE_HEADER.size :]
        checksum = content[: _CHECKSUM.size]
        index = content[_CHECKSUM.size :]
        if checksum != _CHECKSUM.pack(_checksum(index)):
            raise CorruptTokenFileError("The index fails its checksum.")
        self._id_bytes = index[0]
        documents = np.frombuffer(index[1:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        token_counts = self._frames["size"] // self._id_bytes
        self.starts = np.cumulative_sum(token_counts, dtype=int, include_initial=True)[
            : len(documents)
        ]

    def read(
        self, indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield batches of frame indices with their token ids. ``indices`` must be ascending.

        Adjacent frames are coalesced into reads of about 1 MB. Only requested frames are read.
        """
        decompressor = zstandard.ZstdDecompressor()
        is_boundary = (np.diff(indices) != 1) | (
            np.diff(self._offsets[indices] // _READ_BYTES) != 0
        )
        for batch in filter(len, np.split(indices, np.flatnonzero(is_boundary) + 1)):
            starts = self._offsets[batch]
            ends = self._offsets[batch + 1]
            buffer = self._file.read_at(ends[-1] - starts[0], starts[0])
            spans = zip(batch, starts - starts[0], ends - starts[0], strict=True)
            yield batch, [
                self._unpack(decompressor, i, buffer[start:end])
                for i, start, end in spans
            ]

    def _unpack(
        self, decompressor: zstandard.ZstdDecompressor, frame_index: int, frame: bytes
    ) -> np.ndarray:
        _, size, checksum = self._frames[frame_index].item()
        try:
            content = decompressor.stream_reader(frame).read(size)
        except zstandard.ZstdError as exc:
            raise CorruptTokenFileError(
                f"Frame {frame_index} cannot be decompressed."
            ) from exc
        if len(content) != size or _checksum(content) != checksum:
            raise CorruptTokenFileError(f"Frame {frame_index} fails its checksum.")
        return np.frombuffer(content, f"<u{self._id_bytes}")

    def _read_seek_table(self) -> np.ndarray:
        table_end = self._file.size() - _FOOTER.size
        if table_end >= 0:
            num_frames, flags, magic = _FOOTER.unpack(
                self._file.read_at(_FOOTER.size, table_end)
            )
            length = num_frames * _FRAME_DTYPE.itemsize
            if (
                magic == _FOOTER_MAGIC
                and flags == _CHECKSUM_FLAG
                and 0 < length <= table_end
            ):
                frames = np.frombuffer(
                    self._file.read_at(length, table_end - length), _FRAME_DTYPE
                )
                if (
                    frames["stored"].sum() + _SKIPPABLE_HEADER.size + length
                    == table_end
                ):
                    return frames
        raise CorruptTokenFileError(
            "The file does not end in a seek table that covers it."
        )
