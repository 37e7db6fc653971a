"""Vectorized CRC-32C checksums, which neither Python nor Spark provides."""

from __future__ import annotations

import numpy as np

from daybook.llm.texts import expand_ranges
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

# The bit-reversed Castagnoli polynomial and the TFRecord checksum masking constant.
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_BLOCK_BITS = 6
_BLOCK_BYTES = 1 << _BLOCK_BITS


def _apply_linear_map(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Apply a linear map to each register, using one lookup table per byte position."""
    register_bytes = registers.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
    result = table[0].take(register_bytes[:, 0])
    for position in range(1, 4):
        result ^= table[position].take(register_bytes[:, position])
    return result


def _build_zero_shift_tables() -> list[np.ndarray]:
    """Build lookup tables, where table n advances a CRC register by ``2 ** n`` zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    for _ in range(8):
        table = table >> 1 ^ (table & 1) * _POLYNOMIAL
    tables = [table]
    for _ in range(40):
        tables.append(_apply_linear_map(tables[-1], tables[-1]).reshape(4, 256))
    return tables


_ZERO_SHIFT_TABLES = _build_zero_shift_tables()


def _shift_by_zero_bytes(registers: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
    for bit in range(int(byte_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(byte_counts & (1 << bit))
        registers[indices] = _apply_linear_map(
            _ZERO_SHIFT_TABLES[bit], registers[indices]
        )
    return registers


def crc32c(messages: list[bytes]) -> np.ndarray:
    """Return the CRC-32C checksum of each message.

    CRCs are linear, so the blocks of all messages are checksummed in one vectorized pass. Each
    block's CRC is then shifted by the number of bytes after it and XORed into its message's CRC.
    """
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    padded = b"".join(
        part for msg in messages for part in (bytes(-len(msg) % _BLOCK_BYTES), msg)
    )
    words = np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4)
    crcs = np.zeros(len(words), np.uint32)
    for column in words.T:
        crcs = _apply_linear_map(_ZERO_SHIFT_TABLES[2], crcs ^ column)
    block_counts = -(-lengths // _BLOCK_BYTES)
    msg_idx, block_offsets = expand_ranges(1 - block_counts, block_counts)
    registers = _shift_by_zero_bytes(
        np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths
    )
    np.bitwise_xor.at(
        registers, msg_idx, _shift_by_zero_bytes(crcs, -block_offsets << _BLOCK_BITS)
    )
    return ~registers


def masked_crc32c(messages: list[bytes]) -> list[int]:
    """Return masked (rotated and offset) CRCs, which stay reliable for data with embedded CRCs."""
    crcs = crc32c(messages)
    return ((crcs >> 15 | crcs << 17) + _MASK_DELTA).tolist()
