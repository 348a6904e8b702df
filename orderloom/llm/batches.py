"""Apply vectorized kernels to text in chunks of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from orderloom.llm.arrays import find_runs

CHUNK_BYTES = 1 << 19
# Fixed overhead added to each row's text size, which also caps the number of rows per chunk.
_ROW_BYTES = 256
CHUNK_ROW_BITS = (CHUNK_BYTES // _ROW_BYTES).bit_length()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about `chunk_bytes` bytes without splitting any text."""
    row_sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES
    chunk_starts, _ = find_runs(np.cumsum(row_sizes, dtype=np.int64) // chunk_bytes)
    return (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    text: Column,
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` as an Arrow UDF to chunks of `text`, which must not be null.

    Invalid UTF-8 bytes are passed to the kernel as Unicode replacement characters.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_chunks(texts, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each pushed-down filter.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        make_valid_utf8(text)
    )
