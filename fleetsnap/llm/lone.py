"""Find fingerprints that occur exactly once in a corpus.

Selecting unique fingerprints rather than duplicated ones avoids a join: with map-side aggregation each task emits one
row per fingerprint regardless of its frequency, and only those with a count of one are shuffled back by owner key.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    count,
    expr,
    shiftright,
    struct,
)

from fleetsnap.llm.documents import offsets


def filter_unique_fingerprints(
    df: DataFrame, fingerprint_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose fingerprint occurs exactly once, without the ``fingerprint_cols``."""
    value_cols = [column for column in df.columns if column not in fingerprint_cols]
    counts_df = df.groupBy(*fingerprint_cols).agg(
        count("*").alias("_n"), *(F.max(name).alias(name) for name in value_cols)
    )
    return counts_df.filter(col("_n") == 1).select(*value_cols)


def build_unique_position_bitmaps(
    df: DataFrame, key_cols: Sequence[str], fingerprint_cols: Sequence[str]
) -> DataFrame:
    """For each key that has unique fingerprints, encode their ``position`` values as the sparse bitmap ``lone``."""
    unique_df = filter_unique_fingerprints(df, fingerprint_cols).repartition(*key_cols)
    bits = bit_or(expr("shiftleft(1L, position % 64)")).alias("bits")
    bitmap_words_df = unique_df.groupBy(
        *key_cols, shiftright("position", 6).alias("word")
    ).agg(bits)
    return bitmap_words_df.groupBy(*key_cols).agg(
        collect_list(struct("word", "bits")).alias("lone")
    )


def decode_position_bitmaps(bitmaps: pa.Array) -> list[np.ndarray]:
    """Decode each bitmap of a ``lone`` column into sorted positions. A null bitmap yields an empty array."""
    word_indices, bits = (field.to_numpy() for field in bitmaps.flatten().flatten())
    entry_idx, bit_idx = np.divmod(
        np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little")), 64
    )
    boundaries = np.searchsorted(
        entry_idx, offsets(pc.list_value_length(bitmaps).fill_null(0).to_numpy())
    )
    return [
        np.sort(positions)
        for positions in np.split(
            word_indices[entry_idx] * 64 + bit_idx, boundaries[1:-1]
        )
    ]
