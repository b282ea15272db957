"""NumPy views of Arrow columns, and helpers for processing them in size-limited chunks.

A ragged array is a flat array of values plus offsets marking each row's start and the last row's end.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# A task's working memory is a small multiple of the chunk size, or of the longest text if larger.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8_000_000

NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

Batches = Iterator[pa.RecordBatch]


def to_ragged_array(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a ragged array of ``dtype``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to a binary column."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_rows(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary ``parts`` between consecutive offsets into one value per row."""
    data, part_offsets = to_ragged_array(parts)
    return to_binary_array(data, part_offsets[offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_rows(sizes: np.ndarray) -> np.ndarray:
    """Return each value's index within its row, given the row sizes of a ragged array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 well-mixed bits using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points of ``texts`` as a ragged array."""
    utf32_bytes = str(to_ragged_array(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), sizes_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NOT_WHITE_SPACE
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into runs of bytes in ``word_byte_mask``; return the words and per-text offsets."""
    data, offsets = to_ragged_array(texts)
    in_word = word_byte_mask.take(data)
    can_start = np.concatenate([[True], ~in_word])
    can_start[offsets] = True
    can_end = np.concatenate([~in_word, [True]])
    can_end[offsets] = True
    starts = np.flatnonzero(in_word & can_start[:-1])
    stops = np.flatnonzero(in_word & can_end[1:]) + 1
    return to_binary_array(
        data[in_word], sizes_to_offsets(stops - starts)
    ), np.searchsorted(starts, offsets)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Both the JVM and Python hold several copies of a batch outside Spark-managed memory.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def chunk_slices(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_bytes`` each. An oversized row gets its own slice."""
    offsets = to_ragged_array(column)[1]
    start = 0
    while start < len(column):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(max_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def chunks(batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES) -> Batches:
    """Split a task's batches into chunks based on the size of the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], max_bytes)
        )


def map_chunks(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each chunk of a string or binary column without nulls."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply_by_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in chunk_slices(batch, max_bytes)
            )

    return apply_by_chunk(column)


class MemoizedFunction:
    """Memoize a function over binary columns so that a task computes each distinct key once.

    The cache is cleared when it exceeds ``max_bytes``.
    """

    def __init__(self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 32 << 20):
        self._function = func
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._keys = self._values = pa.array([], pa.binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        encoded_keys = keys.dictionary_encode()
        dict_indices = (
            pc.index_in(self._keys, encoded_keys.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded_keys.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        new_keys = encoded_keys.dictionary.filter(cache_indices < 0)
        if len(new_keys):
            cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
                len(new_keys)
            )
            self._keys = pa.concat_arrays([self._keys, new_keys])
            self._values = pa.concat_arrays([self._values, self._function(new_keys)])
        return self._values.take(cache_indices).take(encoded_keys.indices)
