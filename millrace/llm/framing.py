"""Length-delimited record framing with masked checksums, and the record index format.

A record consists of an 8-byte payload length, the checksum of that length, the payload, and the
payload checksum. Integers are little-endian. Each checksum is a CRC-32 masked by a rotation and an
offset, so it stays effective for payloads that contain embedded checksums.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

LENGTH_BYTES = 8
CHECKSUM_BYTES = 4
FRAME_OVERHEAD_BYTES = LENGTH_BYTES + 2 * CHECKSUM_BYTES
# Constant added to the rotated CRC to mask it.
MASK_DELTA = 0xA282EAD8

# Index file entry: a record's offset and size in its shard (including framing) and its document id.
INDEX_ENTRY_DTYPE = np.dtype(
    [("offset", "<i8"), ("size", "<i8"), ("doc_id", "<i8"), ("has_id", "?")]
)


def masked_checksum(data: bytes) -> bytes:
    """Return the masked CRC-32 of ``data`` as four little-endian bytes."""
    crc = zlib.crc32(data)
    masked = (((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(CHECKSUM_BYTES, "little")


def encode_record(payload: bytes) -> bytes:
    """Frame a payload with its length and checksums."""
    length = len(payload).to_bytes(LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_payloads(stream: BinaryIO, count: int) -> Iterator[bytes]:
    """Yield the next ``count`` payloads. Raise ``ValueError`` on a corrupt or missing record."""
    for _ in range(count):
        length = int.from_bytes(_read_verified(stream, LENGTH_BYTES), "little")
        yield _read_verified(stream, length)


def _read_verified(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size + CHECKSUM_BYTES)
    if data[size:] != masked_checksum(data[:size]):
        raise ValueError("a record is damaged or cut short")
    return data[:size]
