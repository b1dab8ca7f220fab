"""Column expressions shared by the operators; all run inside the JVM."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Images are 28 x 28 single-channel pictures stored as 784 unsigned bytes.
IMAGE_SIDE = 28
IMAGE_BYTES = IMAGE_SIDE * IMAGE_SIDE
NUM_CLASSES = 10
# Pixel bytes are scaled by 1/256, which is exact in binary floating point.
PIXEL_SCALE = 1.0 / 256.0


def is_finite(c: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` (negative when ``later`` is earlier)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def md5_key(seed: int | Column, id_col: Column) -> Column:
    """Lower-case hex MD5 of the text ``'<seed>:<id>'``: a repeatable random sort key."""
    return F.md5(F.concat_ws(":", F.lit(seed).cast("string"), id_col.cast("string")))


def hex8_uniform(text: Column) -> Column:
    """A uniform number in (0, 1) from the first 8 hex digits of the MD5 of ``text``."""
    bits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2**32))


def image_checks(pixels: Column, height: Column, width: Column) -> tuple[Column, Column]:
    """``(n_bytes, reason)`` for an image row; reason is null for a valid image."""
    n_bytes = F.length(pixels)
    reason = (
        F.when(pixels.isNull(), F.lit("null_pixels"))
        .when((height != IMAGE_SIDE) | (width != IMAGE_SIDE), F.lit("bad_shape"))
        .when(n_bytes != height * width, F.lit("bad_length"))
    )
    return n_bytes, reason


def is_valid_image(pixels: Column, height: Column, width: Column) -> Column:
    """Pixels present, declared 28 x 28, and exactly 784 bytes long."""
    return (
        pixels.isNotNull()
        & (height == IMAGE_SIDE)
        & (width == IMAGE_SIDE)
        & (F.length(pixels) == IMAGE_BYTES)
    )


def pixel_bytes(pixels: Column) -> Column:
    """The unsigned bytes of a binary column as ARRAY<INT>, in stored order."""
    pairs = F.regexp_extract_all(F.hex(pixels), F.lit("(..)"), 1)
    return F.transform(pairs, lambda h: F.conv(h, 16, 10).cast("int"))


def image_tensor(pixels: Column, shape=(1, IMAGE_SIDE, IMAGE_SIDE), scale: float = PIXEL_SCALE) -> Column:
    """Channel x row x column ARRAY<ARRAY<ARRAY<DOUBLE>>> of scaled pixel bytes.

    The byte array is bound once through a one-element ``transform`` so the
    optimizer cannot inline and recompute it for every slice.
    """
    channels, rows, cols = shape
    plane = rows * cols

    def build(v: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(channels - 1)),
            lambda ch: F.transform(
                F.sequence(F.lit(0), F.lit(rows - 1)),
                lambda r: F.transform(
                    F.slice(v, ch * plane + r * cols + 1, cols),
                    lambda x: x.cast("double") * F.lit(scale),
                ),
            ),
        )

    return F.element_at(F.transform(F.array(pixel_bytes(pixels)), build), 1)


def flatten_tensor(image: Column) -> Column:
    """Row-major flattening of a channel x row x column tensor."""
    return F.flatten(F.flatten(image))


def softmax(logits: Column) -> Column:
    """Numerically stable softmax of an ARRAY<DOUBLE>: exp(z - max z) / sum."""

    def build(z: Column) -> Column:
        m = F.array_max(z)
        e = F.transform(z, lambda v: F.exp(v - m))
        return F.element_at(
            F.transform(F.array(e), lambda ee: F.transform(ee, lambda v: v / F.aggregate(ee, F.lit(0.0), lambda a, x: a + x))),
            1,
        )

    return F.element_at(F.transform(F.array(logits), build), 1)


def relu_strict(z: Column, what: str = "dense output") -> Column:
    """max(z, 0) elementwise; a null or NaN element fails the job instead of becoming 0."""
    bad = F.exists(z, lambda v: v.isNull() | F.isnan(v))
    return F.when(z.isNull() | bad, F.raise_error(F.lit(f"null or NaN in {what}"))).otherwise(
        F.transform(z, lambda v: F.greatest(v, F.lit(0.0)))
    )


def wilson_interval(successes: Column, n: Column, z: float = 1.96) -> tuple[Column, Column]:
    """Lower and upper bounds of the Wilson score interval for a proportion."""
    nd = n.cast("double")
    p = successes.cast("double") / nd
    z2 = z * z
    centre = (p + F.lit(z2) / (2 * nd)) / (1 + F.lit(z2) / nd)
    half = F.lit(z) * F.sqrt(p * (1 - p) / nd + F.lit(z2) / (4 * nd * nd)) / (1 + F.lit(z2) / nd)
    empty = n == 0
    return (
        F.when(empty, F.lit(None).cast("double")).otherwise(centre - half),
        F.when(empty, F.lit(None).cast("double")).otherwise(centre + half),
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, null when the denominator is null or 0."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double")
    )


TWO_PI = 2.0 * math.pi
