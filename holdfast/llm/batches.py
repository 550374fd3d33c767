"""Helpers for applying NumPy code to a text column in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough for a chunk's working arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 17
CHUNK_ROWS = 1 << 10

_WORKING_MEMORY = 30 << 20


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``chunk_bytes`` and at most ``CHUNK_ROWS`` rows. Texts are never split."""
    # After freeing a block this large, glibc reuses smaller ones instead of faulting in new pages for each chunk.
    np.empty(_WORKING_MEMORY, np.uint8)
    row_sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes // CHUNK_ROWS
    )
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. The other columns stay in the JVM."""

    def evaluate(texts):
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    # Mark the UDF as nondeterministic so a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(evaluate, result_type).asNondeterministic()(text)
