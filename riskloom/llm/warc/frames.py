"""Zstandard frame encoding and decoding (RFC 8878 and the IIPC's "Zstandard Compression for WARC Files")."""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import zstandard

_DATA_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGIC = 0x184D2A50
_DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1

# Spark cannot store a larger value, and a frame that declares a larger size is most likely corrupt.
MAX_FRAME_BYTES = 2**31 - 2**20

_DICTIONARY_BYTES = 2**15
_TRAINING_BYTES = 2**20


class DamagedArchive(ValueError):
    """Raised when an archive or record is corrupt or malformed."""


def build_skippable_frame(content: bytes, magic: int = _SKIPPABLE_MAGIC) -> bytes:
    """Wrap ``content`` in a skippable frame, which decoders ignore."""
    return struct.pack("<II", magic, len(content)) + content


def compress_records(
    records: Iterable[bytes], level: int
) -> tuple[bytes, Iterator[bytes]]:
    """Train a dictionary on the first records and return its frame, plus an iterator of one frame per record.

    The dictionary frame is empty if there are too few records to train on.
    """
    records, samples, n_bytes = iter(records), [], 0
    while n_bytes < _TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            min(_DICTIONARY_BYTES, n_bytes // 8), samples, k=200, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        dictionary_frame = build_skippable_frame(
            zstandard.compress(dictionary.as_bytes()), _DICTIONARY_MAGIC
        )
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    return dictionary_frame, map(compressor.compress, chain(samples, records))


class FrameReader:
    """Reads an archive one frame at a time. ``offset`` is the byte offset of the most recent frame.

    Frame boundaries come from block headers, without decompression, so corrupt content does not affect the next frame.
    """

    def __init__(
        self, stream: BinaryIO, max_content_bytes: int = MAX_FRAME_BYTES
    ) -> None:
        self.offset = 0
        self._stream, self._position = stream, 0
        self._max_content_bytes = max_content_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[bytes]:
        """Yield compressed data frames, loading any leading dictionary and ignoring other skippable frames."""
        while first_byte := self._stream.read(1):
            self.offset, self._position = self._position, self._position + 1
            magic_bytes = first_byte + self._read(3)
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _DATA_MAGIC:
                yield self._data_frame(magic_bytes)
            elif magic & ~0xF == _SKIPPABLE_MAGIC:
                content = self._read(int.from_bytes(self._read(4), "little"))
                if magic == _DICTIONARY_MAGIC:
                    self._load_dictionary(content)
            else:
                raise DamagedArchive("no Zstandard frame starts here")

    def decode(self, frame: bytes) -> bytes:
        """Decompress a frame, validating its content size and checksum.

        The declared size is optional and a small frame can expand to gigabytes, so the limit is checked incrementally.
        """
        chunks, n_bytes = [], 0
        try:
            declared_bytes = zstandard.frame_content_size(frame)
            for chunk in self._decompressor.read_to_iter(frame):
                n_bytes += len(chunk)
                if max(n_bytes, declared_bytes) > self._max_content_bytes:
                    raise DamagedArchive(
                        f"the frame's content exceeds {self._max_content_bytes} bytes"
                    )
                chunks.append(chunk)
        except zstandard.ZstdError as error:
            raise DamagedArchive(str(error)) from error
        return b"".join(chunks)

    def _load_dictionary(self, content: bytes) -> None:
        self._decompressor = zstandard.ZstdDecompressor()
        if int.from_bytes(content[:4], "little") == _DATA_MAGIC:
            content = self.decode(content)
        try:
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise DamagedArchive(str(error)) from error

    def _data_frame(self, magic: bytes) -> bytes:
        prefix = magic + self._read(1)
        parts = [prefix, self._read(zstandard.frame_header_size(prefix) - len(prefix))]
        is_last = False
        while not is_last:
            header = self._read(3)
            size, flags = divmod(int.from_bytes(header, "little"), 8)
            block_type, is_last = divmod(flags, 2)
            parts += [
                header,
                self._read(1 if block_type == _RUN_LENGTH_BLOCK else size),
            ]
        has_checksum = prefix[-1] & 0b100
        return b"".join([*parts, self._read(4 if has_checksum else 0)])

    def _read(self, n_bytes: int) -> bytes:
        data = self._stream.read(min(n_bytes, MAX_FRAME_BYTES))
        self._position += len(data)
        if len(data) < n_bytes:
            raise DamagedArchive("the archive ends within a frame")
        return data
