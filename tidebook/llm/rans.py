"""Block codec for token ids using static range asymmetric numeral systems (rANS; Duda, 2013).

Ids are interleaved across multiple coder states (lanes) that share one stream of 32-bit words (Giesen, "Interleaved
Entropy Coders", 2014). A block is split into equal-length segments. Each segment has a checkpoint with its initial
lane states and stream offset, so segments can be decoded independently or in parallel.

Block layout (little-endian):

    header       "RANS", frequency table CRC-32, id count, segment count, steps per segment, lane count   6 x 4 bytes
    checkpoints  per segment: first word offset (4 bytes), CRC-32 of its ids (4), lane states (8 each)
    stream       32-bit words
    trailer      CRC-32 of all preceding bytes
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

TOKEN_ID_DTYPE = np.dtype("<u4")

# Frequencies sum to 2 ** PRECISION_BITS. Between ids, each state is in [STATE_LOWER_BOUND, STATE_LOWER_BOUND * 2 ** 32).
PRECISION_BITS = 20
STATE_LOWER_BOUND = 2**31

IDS_PER_SEGMENT = 2**18
IDS_PER_LANE = 384

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4s5I")


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


@dataclass(frozen=True)
class FrequencyTable:
    """Normalized token id frequencies, shared by all blocks of a corpus."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Normalize counts to the coder's range, giving every observed id a nonzero frequency."""
        is_observed = counts > 0
        free_slots = 2**PRECISION_BITS - int(is_observed.sum())
        if free_slots < 0:
            raise ValueError(f"At most {2**PRECISION_BITS} different ids can be coded")
        frequencies = is_observed + (counts / max(counts.sum(), 1) * free_slots).astype(
            np.int64
        )
        if is_observed.any():
            frequencies[counts.argmax()] += 2**PRECISION_BITS - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.frequencies.astype("<u4"))

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=TOKEN_ID_DTYPE),
            self.frequencies.astype(np.int64),
        )


def encode_block(
    ids: np.ndarray, table: FrequencyTable, segment_ids: int = IDS_PER_SEGMENT
) -> bytes:
    """Encode a non-empty array of token ids. Every id must have a nonzero frequency in `table`."""
    num_segments = -(-len(ids) // segment_ids)
    num_lanes = -(-len(ids) // (num_segments * IDS_PER_LANE))
    num_steps = -(-len(ids) // (num_segments * num_lanes))
    padded_ids = np.full(
        (num_segments, num_steps, num_lanes), table.frequencies.argmax(), TOKEN_ID_DTYPE
    )
    padded_ids.reshape(-1)[: len(ids)] = ids

    # rANS is last-in, first-out, so encode the ids in reverse order.
    checkpoints = np.zeros(num_segments, _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, STATE_LOWER_BOUND, np.uint64)
    emitted = []
    num_emitted = 0
    for segment in reversed(range(num_segments)):
        frequencies = table.frequencies.take(padded_ids[segment, ::-1])
        starts = table.starts.take(padded_ids[segment, ::-1])
        if not frequencies.all():
            raise ValueError("An id is missing from the frequency table")
        upper_bounds = frequencies << (63 - PRECISION_BITS)
        complements = 2**PRECISION_BITS - frequencies
        for frequency, start, upper_bound, complement in zip(
            frequencies, starts, upper_bounds, complements
        ):
            (overflow_lanes,) = (states >= upper_bound).nonzero()
            emitted.append(states[overflow_lanes])
            states[overflow_lanes] = emitted[-1] >> 32
            states += states // frequency * complement + start
            num_emitted += len(overflow_lanes)
        checkpoints[segment] = num_emitted, zlib.crc32(padded_ids[segment]), states
    checkpoints["first_word"] = num_emitted - checkpoints["first_word"]

    header = _HEADER.pack(
        _MAGIC, table.checksum, len(ids), num_segments, num_steps, num_lanes
    )
    body = (
        header
        + checkpoints.tobytes()
        + np.concatenate(emitted[::-1]).astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids in [start, stop), by default the whole block. Only the needed segments are decoded, in parallel."""
    body = memoryview(block)[:-4]
    if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The block's bytes do not match their checksum")
    magic, table_checksum, num_ids, num_segments, num_steps, num_lanes = (
        _HEADER.unpack_from(body)
    )
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError("The block was not coded with this frequency table")
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(num_lanes), num_segments, _HEADER.size
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + checkpoints.nbytes)

    stop = num_ids if stop is None else min(stop, num_ids)
    segment_size = num_steps * num_lanes
    checkpoints = checkpoints[start // segment_size : -(-stop // segment_size)]
    states = checkpoints["states"].flatten()
    cursors = checkpoints["first_word"].astype(np.int64)
    lane_offsets = np.arange(len(checkpoints) + 1) * num_lanes
    decoded = np.empty((len(checkpoints), num_steps, num_lanes), TOKEN_ID_DTYPE)
    for step in range(num_steps):
        slots = states & (2**PRECISION_BITS - 1)
        ids = table.id_of_slot.take(slots.view(np.int64))
        decoded[:, step] = ids.reshape(-1, num_lanes)
        states = (
            table.frequencies.take(ids) * (states >> PRECISION_BITS)
            + slots
            - table.starts.take(ids)
        )
        (underflow_lanes,) = (states < STATE_LOWER_BOUND).nonzero()
        bounds = underflow_lanes.searchsorted(lane_offsets)
        read_counts = bounds[1:] - bounds[:-1]
        word_indices = (cursors - bounds[:-1]).repeat(read_counts) + np.arange(
            len(underflow_lanes)
        )
        states[underflow_lanes] = states[underflow_lanes] << 32 | words.take(
            word_indices, mode="clip"
        )
        cursors += read_counts
    if [zlib.crc32(segment) for segment in decoded] != checkpoints["checksum"].tolist():
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return decoded.reshape(-1)[start % segment_size :][: max(stop - start, 0)]


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("first_word", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )
