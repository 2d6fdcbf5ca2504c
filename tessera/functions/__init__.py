"""Column expressions built only from Spark's built-in functions, so they stay in generated code."""

from tessera.functions.numeric import nan_to_null, parse_number
from tessera.functions.labels import (
    argmax_index,
    bucket_label,
    sigmoid,
    softmax,
    threshold_label,
)
from tessera.functions.pixels import denormalize_pixels, normalize_pixels

__all__ = [
    "argmax_index",
    "bucket_label",
    "nan_to_null",
    "parse_number",
    "sigmoid",
    "softmax",
    "threshold_label",
]
