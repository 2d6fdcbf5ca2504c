"""Pixel scaling for digit images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean and standard deviation of the digit pixel intensities in [0, 1], used for training.
PIXEL_MEAN = 0.1307
PIXEL_STD = 0.3081


def normalize_pixels(pixels: Column | str, mean: float = PIXEL_MEAN, std: float = PIXEL_STD) -> Column:
    """``(p / 255 - mean) / std`` for each pixel, as floats, in the same order."""
    a = F.col(pixels) if isinstance(pixels, str) else pixels
    return F.transform(a, lambda p: ((p.cast("double") / 255.0 - mean) / std).cast("float"))


def denormalize_pixels(values: Column | str, mean: float = PIXEL_MEAN, std: float = PIXEL_STD) -> Column:
    """``clamp(z * std + mean, 0, 1)`` for each normalised value: display intensities."""
    a = F.col(values) if isinstance(values, str) else values
    return F.transform(
        a, lambda z: F.least(F.greatest(z.cast("double") * std + mean, F.lit(0.0)), F.lit(1.0)).cast("float"))
