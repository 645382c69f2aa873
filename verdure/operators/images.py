"""Image-table operators: narrow, shuffle-free jobs over decoded images.

Each operator runs a NumPy kernel per image on Arrow batches.  Only aggregations
(filter gradients summed over all images, folded patches per image) shuffle.
Image rows are ``(image_id, height, width, pixels)`` with RGB bytes; tensor
rows are ``(image_id, channels, height, width, values)`` in C, H, W order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from verdure.functions import pixels as px
from verdure.functions.columns import uniform_draw

IMAGE_OUT = T.StructType([
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])
TENSOR_OUT = T.StructType([
    T.StructField("channels", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    # Without nulls among the numbers, Spark need not look at each for one.
    T.StructField("values", T.ArrayType(T.DoubleType(), containsNull=False)),
])
#: Only the numbers of a tensor whose size is known.
VALUES_OUT = T.StructType([TENSOR_OUT["values"]])

# Rows that a task turns into results at a time: a 224 x 224 tensor is ~1.2 MB.
IMAGE_BATCH_ROWS = 4


def _fields(column: pa.StructArray) -> Iterator[tuple]:
    """The rows of a struct column; arrays of numbers as NumPy arrays."""

    def values(field: pa.Array) -> list:
        if pa.types.is_list(field.type) and pa.types.is_floating(field.type.value_type):
            return [x.values.to_numpy(zero_copy_only=False) if x.is_valid else None for x in field]
        return field.to_pylist()

    return zip(*map(values, column.flatten()), strict=True)


def _results(values: list, kind: T.DataType) -> pa.Array:
    """A column of results; tensors are copied whole, not number by number."""
    if not isinstance(kind, T.ArrayType) or kind.elementType != T.DoubleType():
        return pa.array(values, to_arrow_type(kind))
    ends = np.cumsum([0, *(0 if v is None else len(v) for v in values)], dtype=np.int32)
    flat = np.concatenate([np.zeros(0), *(v for v in values if v is not None)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat), type=to_arrow_type(kind), mask=pa.array([v is None for v in values]))


def apply_rowwise(df: DataFrame, fn: Callable, out_type: T.StructType, in_cols, keep=("image_id",)) -> DataFrame:
    """Apply ``fn(*in_cols)`` per row in Arrow batches; keep ``keep`` columns
    and add the fields of ``out_type``.

    ``fn`` returns a tuple matching ``out_type`` (all None for no result).
    Results leave in small slices, whatever the size of the incoming batches.
    """
    given = df.select(*keep, F.struct(*in_cols).alias("_in"))
    schema = T.StructType([*given.schema.fields[:-1], *out_type.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), IMAGE_BATCH_ROWS):
                *kept, rows = batch.slice(start, IMAGE_BATCH_ROWS).columns
                out = zip(*(fn(*row) for row in _fields(rows)), strict=True)
                made = [_results(list(values), field.dataType) for values, field in zip(out, out_type.fields, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=schema.names)

    return given.mapInArrow(run, schema)


def spread(images: DataFrame) -> DataFrame:
    """``images`` over all task slots, for work that takes far longer than moving
    them; a table of many partitions stays as it is."""
    slots = 2 * images.sparkSession.sparkContext.defaultParallelism
    return images if images.rdd.getNumPartitions() >= slots else images.repartition(slots)


def _image_kernel(kernel: Callable[[np.ndarray], np.ndarray]):
    def fn(h, w, data, *params):
        if data is None:
            return (None, None, None)
        out = kernel(px.to_image(h, w, data), *params)
        return (int(out.shape[0]), int(out.shape[1]), px.to_bytes(out))

    return fn


def _tensor_result(t: np.ndarray | None):
    if t is None:
        return (None, None, None, None)
    return (int(t.shape[0]), int(t.shape[1]), int(t.shape[2]), t.ravel().astype(np.float64, copy=False))


def _tensor_of(c, h, w, values) -> np.ndarray:
    return np.asarray(values, dtype=np.float64).reshape(int(c), int(h), int(w))


# ----------------------------------------------------------------- images


def map_images(df: DataFrame, kernel: Callable, *param_cols, keep=("image_id",)) -> DataFrame:
    """Apply an image -> image kernel (plus per-row parameter columns)."""
    return apply_rowwise(df, _image_kernel(kernel), IMAGE_OUT, ["height", "width", "pixels", *param_cols], keep)


def resize_images(df: DataFrame, height: int = 224, width: int = 224, method: str = "bicubic") -> DataFrame:
    return map_images(df, lambda img: px.resize(img, height, width, method))


def resize_short_side(df: DataFrame, size: int = 224, method: str = "bilinear") -> DataFrame:
    def k(img):
        nh, nw = px.short_side_size(img.shape[0], img.shape[1], size)
        return px.resize(img, nh, nw, method)

    return map_images(df, k)


def flip_images(df: DataFrame) -> DataFrame:
    """Three rows per image: variants 'h', 'v' and 'hv'."""
    variants = [("h", True, False), ("v", False, True), ("hv", True, True)]
    rows = df.select(
        "image_id", "height", "width", "pixels",
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("variant"), F.lit(hz).alias("hz"), F.lit(vt).alias("vt")) for n, hz, vt in variants
        ])),
    )
    out = map_images(rows, lambda img, hz, vt: px.flip(img, hz, vt), "hz", "vt", keep=("image_id", "variant"))
    return out


def rotate_images(df: DataFrame, angle: float = 25.0) -> DataFrame:
    return map_images(df, lambda img: px.rotate_nearest(img, angle))


def roll_images(df: DataFrame, ox: int = 3, oy: int = 2) -> DataFrame:
    return map_images(df, lambda img: px.roll(img, ox, oy))


def box_filter(df: DataFrame) -> DataFrame:
    return map_images(df, px.box_filter)


def jitter_draws(df: DataFrame, seed: int = 23, purpose: str = "jitter", extra: list | None = None) -> DataFrame:
    """Seeded brightness, contrast and order draws per row."""
    prefix = [F.lit(f"{seed}:{purpose}:")] + (extra or [])

    def draw(n: str):
        return uniform_draw(*prefix, F.lit(f"{n}:"), F.col("image_id"))

    return df.withColumn("brightness", 1.25 * draw("b")).withColumn(
        "contrast", 0.75 + 0.5 * draw("c")
    ).withColumn("brightness_first", draw("o") < 0.5)


def color_jitter(df: DataFrame, seed: int = 23) -> DataFrame:
    drawn = jitter_draws(df, seed)
    out = map_images(
        drawn,
        lambda img, b, c, first: px.color_jitter(img, b, c, first),
        "brightness", "contrast", "brightness_first",
        keep=("image_id", "brightness", "contrast", "brightness_first"),
    )
    return out.select("image_id", "brightness", "contrast", "brightness_first", "pixels")


# ----------------------------------------------------------------- tensors


def map_tensor_of_image(df: DataFrame, kernel: Callable[[np.ndarray], np.ndarray | None], *param_cols, keep=("image_id",)) -> DataFrame:
    """Image rows -> tensor rows through ``kernel(tensor01)``."""

    def fn(h, w, data, *params):
        if data is None:
            return (None, None, None, None)
        return _tensor_result(kernel(px.to_tensor(px.to_image(h, w, data)), *params))

    return apply_rowwise(df, fn, TENSOR_OUT, ["height", "width", "pixels", *param_cols], keep)


def map_tensors(df: DataFrame, kernel: Callable[[np.ndarray], np.ndarray | None], keep=("image_id",)) -> DataFrame:
    """Tensor rows -> tensor rows."""

    def fn(c, h, w, values):
        if values is None:
            return (None, None, None, None)
        return _tensor_result(kernel(_tensor_of(c, h, w, values)))

    return apply_rowwise(df, fn, TENSOR_OUT, ["channels", "height", "width", "values"], keep)


def to_normalized_tensor(df: DataFrame) -> DataFrame:
    return map_tensor_of_image(df, px.normalize)


def to_unit_tensor(df: DataFrame) -> DataFrame:
    """pixel / 255 tensors (no normalisation)."""
    return map_tensor_of_image(df, lambda t: t)


def denormalize_tensor(tensors: DataFrame, rescale: bool = False) -> DataFrame:
    def fn(c, h, w, values):
        if values is None:
            return (None, None, None)
        img = px.denormalize(_tensor_of(c, h, w, values), rescale)
        return (int(h), int(w), px.to_bytes(img))

    return apply_rowwise(tensors, fn, IMAGE_OUT, ["channels", "height", "width", "values"])


def rescale_tensor(tensors: DataFrame) -> DataFrame:
    return map_tensors(tensors, px.rescale_unit)


def clamp_channels(tensors: DataFrame) -> DataFrame:
    return map_tensors(tensors, px.clamp_channels)


def gentle_blur(df: DataFrame) -> DataFrame:
    return map_tensor_of_image(df, px.gentle_blur)


def gaussian_blur(df: DataFrame, sigma: float = 1.0) -> DataFrame:
    return map_tensor_of_image(df, lambda t: px.gaussian_blur(t, sigma))


def conv_features(df: DataFrame, stride: int = 1, pad: int = 1) -> DataFrame:
    w, b = px.rule_filter_bank()

    def k(t):
        if px.conv_out_size(t.shape[1], w.shape[2], pad, stride) < 1 or px.conv_out_size(t.shape[2], w.shape[3], pad, stride) < 1:
            return None
        return px.conv_forward(t, w, b, stride, pad)

    return map_tensor_of_image(df, k).where(F.col("values").isNotNull())


def _conv_grads(t, w, stride, pad):
    ho = px.conv_out_size(t.shape[1], w.shape[2], pad, stride)
    wo = px.conv_out_size(t.shape[2], w.shape[3], pad, stride)
    if ho < 1 or wo < 1:
        return None
    dout = px.rule_upstream(w.shape[0], ho, wo)
    return px.conv_backward(t, w, dout, stride, pad)


def conv_gradients(df: DataFrame, stride: int = 1, pad: int = 1) -> DataFrame:
    """Filter and bias gradients summed over all images.

    Each task emits one partial vector per image; the sum is a partially
    aggregated ``groupBy(param, index)``, so no image data is shuffled.
    """
    w, _ = px.rule_filter_bank()
    out_type = T.StructType([T.StructField("grad", T.ArrayType(T.DoubleType()))])

    def fn(h, wd, data):
        if data is None:
            return (None,)
        g = _conv_grads(px.to_tensor(px.to_image(h, wd, data)), w, stride, pad)
        if g is None:
            return (None,)
        _, dw, db = g
        return (np.concatenate([dw.ravel(), db]),)

    n_w = w.size
    parts = apply_rowwise(df, fn, out_type, ["height", "width", "pixels"])
    return (
        parts.select(F.posexplode("grad").alias("pos", "value"))
        .groupBy("pos")
        .agg(F.sum("value").alias("value"))
        .select(
            F.when(F.col("pos") < n_w, F.lit("w")).otherwise(F.lit("b")).alias("param"),
            F.when(F.col("pos") < n_w, F.col("pos")).otherwise(F.col("pos") - n_w).cast("int").alias("index"),
            "value",
        )
    )


def conv_input_gradients(df: DataFrame, stride: int = 1, pad: int = 1) -> DataFrame:
    """Per-image input gradient dx of the convolution (the side table)."""
    w, _ = px.rule_filter_bank()

    def k(t):
        g = _conv_grads(t, w, stride, pad)
        return None if g is None else g[0]

    return map_tensor_of_image(df, k).where(F.col("values").isNotNull())


def max_pool(df: DataFrame, pool_height: int = 2, pool_width: int = 2, stride: int = 2) -> DataFrame:
    return map_tensor_of_image(df, lambda t: px.max_pool(t, pool_height, pool_width, stride)).where(
        F.col("values").isNotNull()
    )


def max_pool_gradients(df: DataFrame, pool_height: int = 2, pool_width: int = 2, stride: int = 2) -> DataFrame:
    def k(t):
        out = px.max_pool(t, pool_height, pool_width, stride)
        if out is None:
            return None
        return px.max_pool_backward(t, np.ones_like(out), pool_height, pool_width, stride)

    return map_tensor_of_image(df, k).where(F.col("values").isNotNull())


def extract_patches(df: DataFrame, field_height: int = 3, field_width: int = 3, padding: int = 1, stride: int = 1) -> DataFrame:
    """One row per (image_id, out_y, out_x) sliding window."""
    schema = T.StructType([
        df.schema["image_id"],
        T.StructField("out_y", T.IntegerType()),
        T.StructField("out_x", T.IntegerType()),
        T.StructField("patch", T.ArrayType(T.DoubleType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An image's patches take some ten times its tensor's room: one image at a time.
        for batch in batches:
            for k in range(len(batch)):
                h, w, data = (batch.column(c)[k].as_py() for c in (1, 2, 3))
                if data is None:
                    continue
                p = px.extract_patches(px.to_tensor(px.to_image(h, w, data)), field_height, field_width, padding, stride)
                ho, wo, size = p.shape
                y, x = np.divmod(np.arange(ho * wo, dtype=np.int32), np.int32(max(1, wo)))
                starts = np.arange(ho * wo + 1, dtype=np.int32) * size
                patches = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(p.ravel()))
                yield pa.RecordBatch.from_arrays([pa.repeat(batch.column(0)[k], ho * wo), pa.array(y), pa.array(x), patches], names=schema.names)

    return df.select("image_id", "height", "width", "pixels").mapInArrow(run, schema)


def fold_patches(
    patches: DataFrame,
    sizes: DataFrame,
    channels: int = 3,
    field_height: int = 3,
    field_width: int = 3,
    padding: int = 1,
    stride: int = 1,
) -> DataFrame:
    """Sum patches back into images; overlaps add, padding is cropped.

    Patches are grouped per image (a group is bounded by one image's size)
    and folded with NumPy.  ``sizes`` gives each image's height and width.
    """
    rows = patches.join(sizes.select("image_id", "height", "width"), on="image_id")
    schema = "image_id string, channels int, height int, width int, values array<double>"

    def fold(of_image: pa.Table) -> pa.Table:
        h, w = of_image["height"][0].as_py(), of_image["width"][0].as_py()
        ho = px.conv_out_size(h, field_height, padding, stride)
        wo = px.conv_out_size(w, field_width, padding, stride)
        grid = np.zeros((ho, wo, channels * field_height * field_width))
        for part in of_image.select(["out_y", "out_x", "patch"]).to_batches():
            y, x, patch = part.columns
            grid[y.to_numpy(), x.to_numpy()] = patch.flatten().to_numpy().reshape(len(part), -1)
        out = px.fold_patches(grid, channels, h, w, field_height, field_width, padding, stride)
        values = pa.ListArray.from_arrays(pa.array([0, out.size], pa.int32()), pa.array(out.ravel()))
        one = [of_image["image_id"][:1].combine_chunks(), *(pa.array([n], pa.int32()) for n in (channels, h, w)), values]
        return pa.Table.from_arrays(one, names=["image_id", "channels", "height", "width", "values"])

    return rows.groupBy("image_id").applyInArrow(fold, schema)


# ----------------------------------------------------------------- pipelines


def augmentation_variants(df: DataFrame, angle: float = 25.0) -> DataFrame:
    """Five preview rows per image: original, hflip, vflip, rotate25 and
    box_filter, all produced in one kernel call per image."""
    out_type = T.StructType([T.StructField("variants", T.ArrayType(T.StructType([
        T.StructField("variant", T.StringType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.BinaryType()),
    ])))])

    def fn(h, w, data):
        if data is None:
            return (None,)
        img = px.to_image(h, w, data)
        outs = [
            ("original", img),
            ("hflip", px.flip(img, True, False)),
            ("vflip", px.flip(img, False, True)),
            (f"rotate{int(angle)}", px.rotate_bilinear(img, angle)),
            ("box_filter", px.box_filter(img)),
        ]
        return ([(n, int(o.shape[0]), int(o.shape[1]), px.to_bytes(o)) for n, o in outs],)

    out = apply_rowwise(df, fn, out_type, ["height", "width", "pixels"])
    return out.select("image_id", F.inline("variants"))


def view_draws(df: DataFrame, seed: int = 23, epochs: int = 3) -> DataFrame:
    """Per (image, epoch): the seeded augmentation parameters."""
    rows = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))

    def draw(n: str):
        return uniform_draw(F.lit(f"{seed}:aug:"), F.col("epoch").cast("string"), F.lit(f":{n}:"), F.col("image_id"))

    return (
        rows.withColumn("angle", -25.0 + 50.0 * draw("angle"))
        .withColumn("hflip", draw("h") < 0.5)
        .withColumn("vflip", draw("v") < 0.5)
        .withColumn("brightness", 1.25 * draw("b"))
        .withColumn("contrast", 0.75 + 0.5 * draw("c"))
        .withColumn("brightness_first", draw("o") < 0.5)
    )


@lru_cache(maxsize=2)
def resized_pixels(height: int, width: int, pixels: bytes, size: int) -> np.ndarray:
    """The image as ``size`` x ``size`` pixels.  An image's views follow one another,
    so it is resized once for all of them; one of the right size stays as it is."""
    img = px.to_image(height, width, pixels)
    return img if img.shape[:2] == (size, size) else px.resize(img, size, size)


@lru_cache(maxsize=2)
def resized_planes(height: int, width: int, pixels: bytes, size: int) -> np.ndarray:
    """The levels of :func:`resized_pixels`, by channel."""
    return px.level_planes(resized_pixels(height, width, pixels, size))


def view_tensor(planes: np.ndarray, size: int, angle: float, hflip: bool, vflip: bool, *jitter) -> np.ndarray:
    """One view of a resized image as a normalised tensor: rotated, mirrored and,
    with ``jitter`` (brightness, contrast, whether brightness comes first), coloured."""
    turned = planes.take(px.source_positions(size, size, angle, hflip, vflip).ravel(), axis=1) if angle or hflip or vflip else planes[:, :-1]
    levels = px.NORMALIZED[:, px.jittered_levels(px.level_counts(turned), *jitter)] if jitter else px.NORMALIZED
    tensor = np.empty((3, size * size))
    for channel, of, plane in zip(tensor, levels, turned, strict=True):
        of.take(plane, out=channel, mode="clip")
    return tensor.reshape(3, size, size)


def prepare_views(df: DataFrame, seed: int = 23, epochs: int = 3, size: int = 224) -> DataFrame:
    """Training views: resize, rotate, flips, colour jitter and normalise,
    fused into one kernel call per (image, epoch)."""
    drawn = view_draws(df, seed, epochs)

    def fn(h, w, data, *draws):
        return (None if data is None else view_tensor(resized_planes(h, w, data, size), size, *draws).ravel(),)

    keep = ("image_id", "epoch", "label", "angle", "hflip", "vflip", "brightness", "contrast")
    inputs = ["height", "width", "pixels", "angle", "hflip", "vflip", "brightness", "contrast", "brightness_first"]
    return apply_rowwise(drawn, fn, VALUES_OUT, inputs, keep)
