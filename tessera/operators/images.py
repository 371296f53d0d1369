"""Image tensors stored as flat channel-last pixel arrays: validation, scaling, per-channel
statistics and standardisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import normalize_channels, scale_pixels


def quarantine_reason(height: int = 32, width: int = 32, channels: int = 3, max_value: int = 255) -> Column:
    """Why an image is unusable, or null when it is valid. Checks in order: ``null_pixels``,
    ``shape`` (declared shape differs), ``length`` (value count differs from the declared shape),
    ``range`` (a missing value or one outside ``0..max_value``)."""
    p = F.col("pixels")
    # Whole-array functions, which Spark compiles. Without a negative value, a search for -1 gives null only if a value is missing.
    out_of_range = (F.array_min(p) < 0) | (F.array_max(p) > max_value) | F.array_contains(p, F.lit(-1)).isNull()
    return (
        F.when(p.isNull(), F.lit("null_pixels"))
        .when(
            ~((F.col("height") == height) & (F.col("width") == width) & (F.col("channels") == channels)),
            F.lit("shape"),
        )
        .when(F.size(p) != F.col("height") * F.col("width") * F.col("channels"), F.lit("length"))
        .when(out_of_range, F.lit("range"))
    )


def split_valid(images: DataFrame, height: int = 32, width: int = 32, channels: int = 3) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: usable images, and ``(image_id, reason)`` for the rest."""
    tagged = images.withColumn("_reason", quarantine_reason(height, width, channels))
    valid = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).select("image_id", F.col("_reason").alias("reason"))
    return valid, bad


def channel_stats(images: DataFrame, channels: int = 3, max_value: float = 255.0) -> DataFrame:
    """Mean and population std of ``pixels / max_value`` per channel over every value of every
    image (channel of value i is ``i mod channels``). Partial aggregation keeps the shuffle at one
    row per channel per task."""
    vals = images.select(F.posexplode("pixels").alias("pos", "v"))
    x = F.col("v").cast("double") / F.lit(max_value)
    return (
        vals.groupBy(F.pmod(F.col("pos"), F.lit(channels)).cast("int").alias("channel"))
        .agg(F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"), F.count(F.lit(1)).alias("values"))
    )


def fit_channel_stats(images: DataFrame, channels: int = 3) -> tuple[list[float], list[float]]:
    """Per-channel means and stds collected as two lists (channels rows at most)."""
    rows = {r["channel"]: r for r in channel_stats(images, channels).collect()}
    return [rows[c]["mean"] for c in range(channels)], [rows[c]["std"] for c in range(channels)]


def standardize(pixels: str | Column, mean, std, channels: int = 3, eps: float = 1e-7) -> Column:
    """``(x / 255 - mean_c) / (std_c + eps)`` with fitted statistics."""
    return normalize_channels(scale_pixels(pixels), mean, std, channels, eps)
