"""Array column functions: class scores, one-hot vectors and image pixel arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the ten image labels, by label 0..9.
IMAGE_CLASS_NAMES = ("avion", "auto", "pajaro", "gato", "ciervo", "perro", "rana", "caballo", "barco", "camion")
# Published per-channel means and standard deviations of the 32x32 colour image set (R, G, B).
IMAGE_CHANNEL_MEAN = (0.4914, 0.4822, 0.4465)
IMAGE_CHANNEL_STD = (0.2470, 0.2434, 0.2616)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. A per-row statistic used inside
    an element-wise lambda would otherwise be recomputed for every element (quadratic work)."""
    return F.aggregate(F.array(F.lit(0)), value, lambda acc, _: acc, body)


def predict_class(scores: str | Column) -> Column:
    """0-based index of the largest score, the lowest index on a tie; null for null or empty arrays."""
    s = _col(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def max_score(scores: str | Column) -> Column:
    return F.array_max(_col(scores))


def log_sum_exp(scores: str | Column) -> Column:
    """``log(sum(exp(s)))`` computed without overflow by shifting by the largest score."""
    s = _col(scores)
    return _let(
        F.array_max(s).cast("double"),
        lambda m: m + F.log(F.aggregate(s, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))),
    )


def softmax(scores: str | Column) -> Column:
    """Scores to class probabilities, shifted by the largest score for stability."""
    s = _col(scores)
    shifted = _let(F.array_max(s).cast("double"), lambda m: F.transform(s, lambda x: F.exp(x - m)))
    return _let(
        shifted,
        lambda e: _let(F.aggregate(e, F.lit(0.0).cast("double"), lambda a, y: a + y), lambda t: F.transform(e, lambda x: x / t)),
    )


def cross_entropy_from_logits(scores: str | Column, label: str | Column) -> Column:
    """Negative log softmax probability of the true class."""
    s = _col(scores)
    return log_sum_exp(s) - F.element_at(s, _col(label) + 1)


def one_hot_label(label: str | Column, num_classes: int, dtype: str = "float") -> Column:
    """Fixed-width 0/1 vector with 1 at ``label``; all zeros for a label outside ``0..num_classes-1``."""
    lab = _col(label)
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_classes - 1)),
        lambda j: F.when(j == lab, F.lit(1.0)).otherwise(F.lit(0.0)).cast(dtype),
    )


def label_names(label: str | Column, names: Sequence[str] = IMAGE_CLASS_NAMES) -> Column:
    """Class name for an integer label; null outside the list."""
    lab = _col(label)
    arr = F.array(*[F.lit(n) for n in names])
    return F.when((lab >= 0) & (lab < len(names)), F.element_at(arr, lab + 1))


def scale_pixels(pixels: str | Column, max_value: float = 255.0) -> Column:
    """8-bit values to doubles in [0, 1]."""
    return F.transform(_col(pixels), lambda x: x.cast("double") / F.lit(max_value))


def normalize_channels(
    values: str | Column, mean: Sequence[float] | Column, std: Sequence[float] | Column,
    channels: int = 3, eps: float = 0.0, plane: int | None = None,
) -> Column:
    """``(x - mean_c) / (std_c + eps)`` with ``c = i mod channels`` (channel-last layout), or, with the
    number of values in a ``plane``, ``c = i div plane`` (channel-first)."""
    channel = lambda i: (F.pmod(i, F.lit(channels)) if plane is None else F.floor(i / plane).cast("int"))
    m = mean if isinstance(mean, Column) else _lit_array(mean)
    s = F.transform(std, lambda v: v + F.lit(eps)) if isinstance(std, Column) else _lit_array([v + eps for v in std])
    return F.transform(_col(values), lambda x, i: (x - F.get(m, channel(i))) / F.get(s, channel(i)))


def denormalize_channels(
    values: str | Column, mean: Sequence[float] | Column, std: Sequence[float] | Column, channels: int = 3
) -> Column:
    """``x * std_c + mean_c``: the inverse of :func:`normalize_channels` without epsilon."""
    m = mean if isinstance(mean, Column) else _lit_array(mean)
    s = std if isinstance(std, Column) else _lit_array(std)
    return F.transform(
        _col(values),
        lambda x, i: x * F.element_at(s, F.pmod(i, F.lit(channels)) + 1)
        + F.element_at(m, F.pmod(i, F.lit(channels)) + 1),
    )


def hwc_to_chw(pixels: str | Column, height: int, width: int, channels: int) -> Column:
    """Reorder channel-last values to channel-first: ``out[c*H*W + h*W + w] = in[(h*W + w)*C + c]``."""
    p = _col(pixels)
    hw = height * width
    return F.transform(
        F.sequence(F.lit(0), F.lit(hw * channels - 1)),
        lambda k: F.element_at(p, F.pmod(k, F.lit(hw)) * channels + F.floor(k / hw).cast("int") + 1),
    )


def chw_to_hwc(pixels: str | Column, height: int, width: int, channels: int) -> Column:
    """Inverse of :func:`hwc_to_chw`: ``out[(h*W + w)*C + c] = in[c*H*W + h*W + w]``."""
    p = _col(pixels)
    hw = height * width
    return F.transform(
        F.sequence(F.lit(0), F.lit(hw * channels - 1)),
        lambda k: F.element_at(p, F.pmod(k, F.lit(channels)) * hw + F.floor(k / channels).cast("int") + 1),
    )


def minmax_array(values: str | Column) -> Column:
    """Rescale an array to [0, 1] by its own range; a constant array gives zeros."""
    v = _col(values)
    bounds = F.struct(F.array_min(v).cast("double").alias("lo"), F.array_max(v).cast("double").alias("hi"))

    def rescale(b):
        span = b["hi"] - b["lo"]
        return F.transform(v, lambda x: F.when(span > 0, (x - b["lo"]) / span).otherwise(F.lit(0.0)))

    return _let(bounds, rescale)
