"""Flat byte-array storage for blocks of texts, and column expressions evaluated one block at a time."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import lengths_to_offsets, iter_batch_slices
from skyledger.llm.memory import release_free_memory

BLOCK_BYTES = 2 << 20

# Lookup tables of the bytes that count as word characters. Both include all non-ASCII bytes.
NOT_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        """Create from an Arrow string or binary array. Nulls become empty texts."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> "Texts":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> "Texts":
        return Texts.of(self.to_arrow().take(indices))

    def blocks(self, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, texts) blocks of at most ``max_bytes``. A longer text gets its own block, unsplit."""
        return (
            (rows, self[rows]) for rows in iter_batch_slices(self.offsets, max_bytes)
        )

    def strings(self) -> list[str]:
        """Decode the texts, substituting the replacement character for invalid UTF-8."""
        data = self.data.tobytes()
        return [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(self.offsets.tolist())
        ]

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def words(self, word_bytes: np.ndarray) -> tuple["Texts", np.ndarray]:
        """Split into maximal runs of ``word_bytes``. Return the words and each text's offsets into them."""
        in_word = np.frombuffer(
            self.data.tobytes().translate(word_bytes.tobytes()), bool
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return Texts(
            self.data[in_word], lengths_to_offsets(ends - starts + 1)
        ), np.searchsorted(starts, self.offsets)

    def dictionary(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts. Return the distinct values in first-seen order and each text's index."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()


def as_bytes(text: Column | str) -> Column:
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def map_text_blocks(
    text: Column | str,
    func: Callable[[Texts], Mapping[str, Sequence]],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Map each text to a ``schema_ddl`` struct. ``func`` takes a block of texts and returns one column per field."""
    return_type = StructType.fromDDL(schema_ddl)
    schema = to_arrow_schema(return_type)

    def map_blocks(values: pa.Array) -> pa.Array:
        release_free_memory()
        batches = [
            pa.record_batch(func(block), schema=schema)
            for _, block in Texts.of(values).blocks(block_bytes)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    return F.arrow_udf(map_blocks, return_type)(as_bytes(text))
