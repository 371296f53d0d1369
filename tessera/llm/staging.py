"""Intermediate tables in the shared folder, so that later steps don't recompute earlier ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import new_output_dir
from tessera.sources.tables import write_parquet


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back. A lost executor then
    costs only the current step, and plans that use the table twice compute it once."""
    return write_parquet(df, new_output_dir(df.sparkSession, name))


#: Bits of the filter in ``possible_rows``: 2 MB in memory, whatever the number of keys.
FILTER_BITS = 1 << 24


def key_bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``bits`` bits with one set for each hash in the only column of ``keys``.

    The driver gets the bitmap alone, which has this size whatever the number of keys.
    """
    slot = F.pmod(F.col(keys.columns[0]), F.lit(bits)) + 1
    maps = keys.select(slot.alias("s")).groupBy(F.bitmap_bucket_number("s").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("s")).alias("bits")).collect()
    found = np.zeros(bits // 8, np.uint8)
    for row in maps:  # buckets count from 1
        part = np.frombuffer(row["bits"], np.uint8)
        found[(row["bucket"] - 1) * len(part) : row["bucket"] * len(part)] = part
    return found


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the keys of ``bitmap``."""
    at = hashes & (len(bitmap) * 8 - 1)
    return (bitmap[at >> 3] >> (at & 7) & 1).astype(bool)


def possible_rows(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` whose ``name`` may be in ``keys``, to spare a join the shuffle of the others.

    A bitmap of fixed size marks the hashes of all keys. It never misses a key; with very many keys
    it lets more other rows pass, which the join that follows removes.
    """
    shared = df.sparkSession.sparkContext.broadcast(key_bitmap(keys.select(F.xxhash64(name)), FILTER_BITS))

    @F.pandas_udf("boolean")
    def possible(hashes: pd.Series) -> pd.Series:
        return pd.Series(marked(shared.value, hashes.to_numpy()))

    return df.where(possible(F.xxhash64(name)))
