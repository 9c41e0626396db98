"""Reader and writer for the Zstandard seekable format.

A file consists of independent frames followed by a seek table of their sizes in a skippable frame.
A standard Zstandard decoder reads the file as a single stream and skips the seek table.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification, without the optional per-entry checksums.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
TABLE_HEADER, ENTRY, FOOTER = "<II", "<II", "<IBI"


class SeekableWriter:
    """Writer that groups whole records into frames of about `frame_bytes` uncompressed bytes."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(write_checksum=True)
        self.frame = bytearray()
        self.entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self.frame) + len(record) > self.frame_bytes:
            self._end_frame()
        self.frame += record
        return len(self.entries), len(self.frame) - len(record)

    def finish(self) -> None:
        self._end_frame()
        seek_table = b"".join(self.entries) + struct.pack(
            FOOTER, len(self.entries), 0, SEEKABLE_MAGIC
        )
        self.sink.write(
            struct.pack(TABLE_HEADER, SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self.frame:
            compressed = self.compressor.compress(self.frame)
            self.sink.write(compressed)
            self.entries.append(struct.pack(ENTRY, len(compressed), len(self.frame)))
            self.frame.clear()


class SeekableReader:
    """Reader that loads the seek table from the end of a file, then reads frames on demand."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        footer_start = source.size() - struct.calcsize(FOOTER)
        self.n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(footer_start, source.size())
        )
        if (flags, magic) != (0, SEEKABLE_MAGIC):
            raise ValueError("the file does not end in a seek table without checksums")
        entries = self._read(
            footer_start - self.n_frames * struct.calcsize(ENTRY), footer_start
        )
        self.bounds = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(ENTRY, entries)
            ),
        ]

    def frame(self, index: int) -> bytes:
        return zstandard.decompress(self._read(*self.bounds[index : index + 2]))

    def _read(self, start: int, stop: int) -> bytes:
        return self.source.read_at(stop - start, start)
