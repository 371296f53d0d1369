"""Image jobs: validation and quarantine, pixel scaling, channel statistics, standardisation with
training statistics, fixed normalisation and its inverse, layout conversion, one-hot labels,
class names and per-image rescaling, plus the tensor-preparation job that writes model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import arrays as A
from tessera.operators import images as I
from tessera.session import new_output_dir
from tessera.sources.tables import read_table, write_parquet

HEIGHT, WIDTH, CHANNELS, NUM_CLASSES = 32, 32, 3, 10


def load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    valid, _ = I.split_valid(load_images(spark, data_dir), HEIGHT, WIDTH, CHANNELS)
    return valid


def training_stats(valid: DataFrame) -> tuple[list[float], list[float]]:
    return I.fit_channel_stats(valid.where(F.col("split") == "train"), CHANNELS)


def images_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images whose pixel data do not fit a 32x32 three-channel 8-bit image, with the reason."""
    _, bad = I.split_valid(load_images(spark, data_dir), HEIGHT, WIDTH, CHANNELS)
    return bad


def images_scale_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images with pixel values scaled to [0, 1]."""
    return load_valid(spark, data_dir).select("image_id", A.scale_pixels("pixels").alias("scaled"))


def images_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel mean and population std of scaled values over the valid training images."""
    valid = load_valid(spark, data_dir).where(F.col("split") == "train")
    return I.channel_stats(valid, CHANNELS).select("channel", "mean", "std", "values")


def images_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images of both splits standardised per channel with the training statistics."""
    valid = load_valid(spark, data_dir)
    mean, std = training_stats(valid)
    return valid.select("image_id", "split", I.standardize("pixels", mean, std, CHANNELS).alias("standardized"))


def images_normalize_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images normalised with the published channel constants."""
    valid = load_valid(spark, data_dir)
    norm = A.normalize_channels(A.scale_pixels("pixels"), A.IMAGE_CHANNEL_MEAN, A.IMAGE_CHANNEL_STD, CHANNELS)
    return valid.select("image_id", norm.alias("normalized"))


def images_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised images mapped back to displayable [0, 1] values."""
    norm = images_normalize_fixed(spark, data_dir)
    back = A.denormalize_channels("normalized", A.IMAGE_CHANNEL_MEAN, A.IMAGE_CHANNEL_STD, CHANNELS)
    return norm.select("image_id", back.alias("restored"))


def images_to_channel_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images reordered from height-width-channel to channel-height-width."""
    valid = load_valid(spark, data_dir)
    return valid.select("image_id", A.hwc_to_chw("pixels", HEIGHT, WIDTH, CHANNELS).alias("pixels_chw"))


def images_one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image's label as a ten-wide one-hot vector."""
    imgs = load_images(spark, data_dir)
    return imgs.select("image_id", "label", A.one_hot_label("label", NUM_CLASSES).alias("label_onehot"))


def images_label_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every image's label with its class name."""
    imgs = load_images(spark, data_dir)
    return imgs.select("image_id", "label", A.label_names("label").alias("label_name"))


def images_minmax_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images rescaled to [0, 1] by their own minimum and maximum."""
    valid = load_valid(spark, data_dir)
    return valid.select("image_id", A.minmax_array("pixels").alias("rescaled"))


def prepare_tensors(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Validate images, write the quarantine, the training channel statistics and the
    standardised tensors with one-hot labels below ``base``; return the tensor table."""
    valid, bad = I.split_valid(load_images(spark, data_dir), HEIGHT, WIDTH, CHANNELS)
    bad.write.parquet(f"{base}/quarantine")
    stats = write_parquet(I.channel_stats(valid.where(F.col("split") == "train"), CHANNELS), f"{base}/channel_stats")
    rows = {r["channel"]: r for r in stats.collect()}
    mean = [rows[c]["mean"] for c in range(CHANNELS)]
    std = [rows[c]["std"] for c in range(CHANNELS)]
    tensors = valid.select(
        "image_id", "split", "label",
        I.standardize("pixels", mean, std, CHANNELS).alias("features"),
        A.one_hot_label("label", NUM_CLASSES).alias("label_onehot"),
    )
    return write_parquet(tensors, f"{base}/tensors")


def image_prepare_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate images, write the quarantine, the training channel statistics and the
    standardised tensors with one-hot labels; return the tensor table."""
    return prepare_tensors(spark, data_dir, new_output_dir(spark, "image_prepare_tensors"))
