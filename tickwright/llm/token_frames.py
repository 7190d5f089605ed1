"""Reader and writer for token id files in the Zstandard seekable format, one frame per document.

    document frame ...   little-endian ids, compressed independently
    directory            a skippable frame: bytes per id, then each frame's doc_id
    seek table           a skippable frame: each frame's sizes and checksum, then a footer

``zstd -d`` decompresses such a file to the raw token ids of all documents.
"""

import struct
from array import array
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# Constants of the seekable format; the directory uses the first magic number of skippable frames.
DIRECTORY_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = "<II"
ENTRY = "<III"
FOOTER = "<IBI"
HEADER_BYTES, ENTRY_BYTES, FOOTER_BYTES = map(
    struct.calcsize, (SKIPPABLE_HEADER, ENTRY, FOOTER)
)


class CorruptShardError(ValueError):
    """Raised when a shard is truncated or fails checksum validation."""


class ShardWriter:
    """Appends documents to a stream. Documents must be added in ascending id order."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self.doc_ids, self.n_tokens = array("q"), 0
        self._stream = stream
        self._id_bytes = id_bytes
        self._entries = bytearray()
        self._compress = zstandard.ZstdCompressor(level).compress

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compress(content), content)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        directory = bytes([self._id_bytes]) + np.asarray(self.doc_ids, "<i8").tobytes()
        directory_payload = directory + _checksum(directory).to_bytes(4, "little")
        self._write_frame(
            _pack_skippable_frame(DIRECTORY_MAGIC, directory_payload), b""
        )
        footer = struct.pack(
            FOOTER, len(self.doc_ids) + 1, CHECKSUM_FLAG, SEEKABLE_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            ENTRY, len(frame), len(content), _checksum(content)
        )


class ShardReader:
    """Loads a shard's seek table and directory, then reads document frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        if (footer_offset := file.size() - FOOTER_BYTES) < 0:
            raise CorruptShardError("the file is too short for a seek table")
        num_frames, _, magic = struct.unpack(
            FOOTER, file.read_at(FOOTER_BYTES, footer_offset)
        )
        if magic != SEEKABLE_MAGIC or not 0 < num_frames * ENTRY_BYTES <= footer_offset:
            raise CorruptShardError("the file does not end in a seek table")
        seek_table = file.read_at(
            num_frames * ENTRY_BYTES, footer_offset - num_frames * ENTRY_BYTES
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            np.frombuffer(seek_table, "<u4").reshape(-1, 3).T
        )
        self.offsets = np.append(0, np.cumsum(compressed_sizes, dtype=np.int64))
        directory_payload = self._bytes(num_frames - 1, num_frames)[HEADER_BYTES:]
        if _checksum(directory_payload[:-4]) != int.from_bytes(
            directory_payload[-4:], "little"
        ):
            raise CorruptShardError("the directory does not match its checksum")
        self._dtype = np.dtype(f"<u{directory_payload[0]}")
        self.doc_ids = np.frombuffer(directory_payload[1:-4], "<i8")
        self.token_bounds = np.append(
            0,
            np.cumsum(decompressed_sizes[:-1] // directory_payload[0], dtype=np.int64),
        )

    def read(self, start_frame: int, end_frame: int) -> np.ndarray:
        """Return the token ids in a range of frames, fetched with a single read."""
        data = memoryview(self._bytes(start_frame, end_frame))
        offsets = (
            self.offsets[start_frame : end_frame + 1] - self.offsets[start_frame]
        ).tolist()
        frames = zip(range(start_frame, end_frame), offsets, offsets[1:])
        content = b"".join(
            self._content(frame_idx, data[start:stop])
            for frame_idx, start, stop in frames
        )
        return np.frombuffer(content, self._dtype)

    def _bytes(self, start_frame: int, end_frame: int) -> bytes:
        return self._file.read_at(
            self.offsets[end_frame] - self.offsets[start_frame],
            self.offsets[start_frame],
        )

    def _content(self, frame_idx: int, compressed: memoryview) -> bytes:
        try:
            content = self._decompress(compressed)
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"document {self.doc_ids[frame_idx]} is damaged"
            ) from error
        if _checksum(content) != self._checksums[frame_idx]:
            raise CorruptShardError(
                f"document {self.doc_ids[frame_idx]} does not match its checksum"
            )
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(SKIPPABLE_HEADER, magic, len(payload)) + payload
