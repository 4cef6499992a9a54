"""Variable-length encoding of 32-bit integers with lengths stored separately (Stream VByte; Lemire, Kurz and Rupp, 2018).

Each integer takes one to four little-endian bytes. One control byte holds the lengths of four integers, lowest bits
first, and all control bytes precede the data. A lookup table maps each control byte to a mask of which of the group's
sixteen bytes are stored, so neither encoding nor decoding needs a per-integer branch or loop.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_WIDTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
STORED_BYTE_MASKS = (np.arange(4) < _WIDTHS[:, :, None]).reshape(256, 16)


def encode(numbers: np.ndarray) -> bytes:
    """Encode integers as control bytes followed by data bytes. The last group of four is zero-padded."""
    groups = np.pad(numbers.astype("<u4"), (0, -len(numbers) % 4)).reshape(-1, 4)
    extra_bytes = (
        (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    )
    control_bytes = sum(
        column << shift for column, shift in zip(extra_bytes.T, _SHIFTS)
    )
    stored_indices = np.flatnonzero(STORED_BYTE_MASKS.take(control_bytes, axis=0))
    return (
        control_bytes.tobytes() + groups.view(np.uint8).take(stored_indices).tobytes()
    )


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode the output of ``encode`` back into the original ``count`` integers."""
    control_bytes, data = np.split(np.frombuffer(encoded, np.uint8), [(count + 3) // 4])
    groups = np.zeros(16 * len(control_bytes), np.uint8)
    groups[np.flatnonzero(STORED_BYTE_MASKS.take(control_bytes, axis=0))] = data
    return groups.view("<u4")[:count]
