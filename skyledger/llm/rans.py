"""Static range asymmetric numeral systems (rANS, Duda 2013) with interleaved coders (Giesen 2014).

The ``i``-th id in a block is assigned to lane ``i % lanes``. Lanes advance in lockstep and share one stream of
32-bit words, so each step is a few vectorized operations. Every ``SEGMENT_STEPS`` steps, a checkpoint records the
lane states, the stream offset and the CRC-32 of the next segment's ids. Segments can be decoded independently.
"""

import zlib

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets

PRECISION_BITS = 20
# States lie in [2**31, 2**63).
MIN_STATE = 1 << 31
MAX_LANES = 1024
SEGMENT_STEPS = 512


class Coder:
    """rANS codec for token ids. ``frequencies`` gives each id's slot count and must sum to ``2**PRECISION_BITS``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        if frequencies.sum() != 1 << PRECISION_BITS:
            raise ValueError("damaged frequency table")
        self.frequencies = frequencies.astype(np.uint64)
        self._first_slots = lengths_to_offsets(frequencies)[:-1].astype(np.uint64)
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> "Coder":
        """Build a coder from counts indexed by id, normalized so every observed id has a frequency of at least 1."""
        free_slots = (1 << PRECISION_BITS) - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"more than 2**{PRECISION_BITS} different ids")
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * free_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
        return cls(frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, list[dict]]:
        """Encode ``ids`` into a word stream and checkpoints (``states``, ``word`` offset, ``n_tokens``, ``crc32``)."""
        lanes = int(np.clip(-(-len(ids) // SEGMENT_STEPS), 1, MAX_LANES))
        padding = np.full(-len(ids) % lanes, self.frequencies.argmax())
        step_ids = np.concatenate([ids, padding], dtype=np.intp).reshape(-1, lanes)
        frequencies = self.frequencies[step_ids]
        first_slots = self._first_slots[step_ids]
        if not frequencies.all():
            raise ValueError("an id is missing from the frequency table")

        states = np.full(lanes, MIN_STATE, "<u8")
        checkpoint_states = {}
        words = np.empty(step_ids.shape, "<u4")
        is_written = np.empty(step_ids.shape, bool)
        for step in reversed(range(len(step_ids))):
            words[step] = states
            is_written[step] = overflows = (
                states >> (63 - PRECISION_BITS) >= frequencies[step]
            )
            quotient, remainder = np.divmod(
                np.where(overflows, states >> 32, states), frequencies[step]
            )
            states = (quotient << PRECISION_BITS) + remainder + first_slots[step]
            if step % SEGMENT_STEPS == 0:
                checkpoint_states[step] = states.tobytes()

        checkpoints = []
        word_offsets = lengths_to_offsets(is_written.sum(axis=1)).tolist()
        for step in sorted(checkpoint_states):
            segment = ids[step * lanes : (step + SEGMENT_STEPS) * lanes].astype("<u4")
            checkpoint = {"states": checkpoint_states[step], "word": word_offsets[step]}
            checkpoints.append(
                checkpoint | {"n_tokens": len(segment), "crc32": zlib.crc32(segment)}
            )
        return words[is_written].tobytes(), checkpoints

    def decode(self, stream: bytes, checkpoint: dict) -> np.ndarray:
        """Decode the segment starting at ``checkpoint`` and return its ids as uint32."""
        states = np.frombuffer(checkpoint["states"], "<u8")
        words = np.frombuffer(stream, "<u4", len(stream) // 4)
        step_ids = np.empty(
            (-(-checkpoint["n_tokens"] // len(states)), len(states)), "<u4"
        )
        offset = checkpoint["word"]
        for step in range(len(step_ids)):
            slots = states & ((1 << PRECISION_BITS) - 1)
            step_ids[step] = ids = self._id_of_slot[slots.view(np.int64)].astype(
                np.intp
            )
            states = (
                self.frequencies[ids] * (states >> PRECISION_BITS)
                + slots
                - self._first_slots[ids]
            )
            underflow_lanes = np.flatnonzero(states < MIN_STATE)
            if offset + len(underflow_lanes) > len(words):
                raise ValueError("damaged block: the stream ends too early")
            states[underflow_lanes] = (
                states[underflow_lanes] << 32
                | words[offset : offset + len(underflow_lanes)]
            )
            offset += len(underflow_lanes)

        ids = step_ids.ravel()[: checkpoint["n_tokens"]]
        if zlib.crc32(ids) != checkpoint["crc32"]:
            raise ValueError("damaged block: the checksum does not match")
        return ids
