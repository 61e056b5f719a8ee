"""Length-delimited records with masked checksums, using TFRecord framing.

A record consists of the payload length (8 bytes), the length checksum (4 bytes), the payload, and
the payload checksum (4 bytes). Integers are little-endian. Each checksum is a CRC-32C, masked by a
rotation and an offset so that CRCs embedded in the data cannot weaken it.
"""

import struct
from collections.abc import Sequence

import numpy as np

from ridegauge.llm.common import arrays

HEADER_BYTES, FOOTER_BYTES = 12, 4

# The reflected Castagnoli polynomial, and the offset that masks a checksum.
POLYNOMIAL = 0x82F63B78
MASK_OFFSET = 0xA282EAD8

_BLOCK_BYTES = 128


def _build_crc_tables() -> np.ndarray:
    """Build lookup tables of each byte value's CRC contribution at each position in a block."""
    remainders = np.arange(256, dtype=np.uint32)
    tables = []
    for _ in range(_BLOCK_BYTES):
        for _ in range(8):
            remainders = (remainders >> 1) ^ ((remainders & 1) * np.uint32(POLYNOMIAL))
        tables.append(remainders)
    return np.stack(tables[::-1])


def _crc_init_prefix() -> bytes:
    """Return the four-byte prefix that sets a zeroed CRC register to its all-ones initial value."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (register ^ POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
    return struct.pack("<I", register)


_TABLES = _build_crc_tables()
_PREAMBLE = _crc_init_prefix()


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A zero-initialized CRC is linear and ignores leading zeros, so the block CRCs of all messages
    are computed in one vectorized pass and then combined within each message.
    """
    padded = [
        bytes(-(len(data) + 4) % _BLOCK_BYTES) + _PREAMBLE + data for data in messages
    ]
    blocks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _BLOCK_BYTES)
    crcs = np.zeros(len(blocks), np.uint32)
    for table, column in zip(_TABLES, blocks.T):
        crcs ^= table.take(column)

    offsets = arrays.sizes_to_offsets([len(data) // _BLOCK_BYTES for data in padded])
    indices, ends = offsets[:-1] + 1, offsets[1:]
    while (active := indices < ends).any():
        indices, ends = indices[active], ends[active]
        prev_crc_bytes = crcs[indices - 1].astype("<u4").view(np.uint8).reshape(-1, 4)
        crcs[indices] ^= np.bitwise_xor.reduce(
            _TABLES[np.arange(4), prev_crc_bytes], axis=1
        )
        indices += 1
    return ~crcs[offsets[1:] - 1]


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    masked = (crcs >> 15 | crcs << 17) + np.uint32(MASK_OFFSET)
    return [struct.pack("<I", value) for value in masked.tolist()]


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a record with its length and checksums."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    record_fields = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return [b"".join(fields) for fields in record_fields]


def decode_records(records: Sequence[bytes]) -> list[bytes | None]:
    """Return the payload of each record, or ``None`` if its length or a checksum is invalid."""
    payloads = [record[HEADER_BYTES:-FOOTER_BYTES] for record in records]
    comparisons = zip(payloads, encode_records(payloads), records)
    return [
        payload if expected == actual else None
        for payload, expected, actual in comparisons
    ]
