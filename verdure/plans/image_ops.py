"""Jobs applying image operators to every decoded image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdure.operators import images as ops
from verdure.plans.images import decode_image_files, labelled_image_table


def _images(spark: SparkSession, root: str) -> DataFrame:
    return decode_image_files(spark, root).select("image_id", "height", "width", "pixels")


def resize_images(spark: SparkSession, root: str, height: int = 224, width: int = 224, method: str = "bicubic") -> DataFrame:
    """Every image resized to exactly height x width (aspect ignored)."""
    return ops.resize_images(_images(spark, root), height, width, method)


def resize_short_side(spark: SparkSession, root: str, size: int = 224) -> DataFrame:
    """Every image scaled so its shorter side is ``size`` (aspect kept)."""
    return ops.resize_short_side(_images(spark, root), size)


def to_normalized_tensor(spark: SparkSession, root: str) -> DataFrame:
    """Channel-first tensors normalised by the per-channel mean and std."""
    return ops.to_normalized_tensor(_images(spark, root))


def denormalize_tensor(spark: SparkSession, root: str, rescale: bool = False) -> DataFrame:
    """Normalised tensors turned back into 8-bit RGB pixels."""
    return ops.denormalize_tensor(to_normalized_tensor(spark, root), rescale)


def rescale_tensor(spark: SparkSession, root: str) -> DataFrame:
    """Normalised tensors stretched to [0, 1] over all channels."""
    return ops.rescale_tensor(to_normalized_tensor(spark, root))


def flip_images(spark: SparkSession, root: str) -> DataFrame:
    """Horizontal, vertical and double mirror of every image."""
    return ops.flip_images(_images(spark, root)).select("image_id", "variant", "height", "width", "pixels")


def rotate_images(spark: SparkSession, root: str, angle: float = 25.0) -> DataFrame:
    """Counter-clockwise rotation about the centre, black fill."""
    return ops.rotate_images(_images(spark, root), angle)


def color_jitter(spark: SparkSession, root: str, seed: int = 23) -> DataFrame:
    """Seeded brightness and contrast changes in a seeded order."""
    return ops.color_jitter(_images(spark, root), seed)


def box_filter(spark: SparkSession, root: str) -> DataFrame:
    """The 6 x 6 preview averaging filter (brightens by 36/25)."""
    return ops.box_filter(_images(spark, root))


def gentle_blur(spark: SparkSession, root: str) -> DataFrame:
    """Fixed 3 x 3 gentle blur with zero padding on pixel/255 tensors."""
    return ops.gentle_blur(_images(spark, root))


def gaussian_blur(spark: SparkSession, root: str, sigma: float = 1.0) -> DataFrame:
    """Separable Gaussian blur on pixel/255 tensors."""
    return ops.gaussian_blur(_images(spark, root), sigma)


def roll_images(spark: SparkSession, root: str, ox: int = 3, oy: int = 2) -> DataFrame:
    """Circular shift by (ox, oy) pixels."""
    return ops.roll_images(_images(spark, root), ox, oy)


def clamp_channels(spark: SparkSession, root: str) -> DataFrame:
    """Doubled normalised tensors clamped to the range real pixels give."""
    t = to_normalized_tensor(spark, root)
    doubled = t.withColumn("values", F.transform("values", lambda v: v * 2.0))
    return ops.clamp_channels(doubled)


def prepare_views(spark: SparkSession, root: str, seed: int = 23, epochs: int = 3, size: int = 224) -> DataFrame:
    """Seeded random training view of every labelled image per epoch."""
    return ops.prepare_views(labelled_image_table(spark, root), seed, epochs, size)


def augmentation_variants(spark: SparkSession, root: str) -> DataFrame:
    """Five preview variants of every image."""
    return ops.augmentation_variants(_images(spark, root))


def conv_features(spark: SparkSession, root: str, stride: int = 1, pad: int = 1) -> DataFrame:
    """Feature maps of the rule filter bank over every image."""
    return ops.conv_features(_images(spark, root), stride, pad)


def conv_gradients(spark: SparkSession, root: str, stride: int = 1, pad: int = 1) -> DataFrame:
    """Filter and bias gradients summed over every image."""
    return ops.conv_gradients(_images(spark, root), stride, pad)


def conv_input_gradients(spark: SparkSession, root: str, stride: int = 1, pad: int = 1) -> DataFrame:
    """Per-image input gradient of the convolution."""
    return ops.conv_input_gradients(_images(spark, root), stride, pad)


def max_pool(spark: SparkSession, root: str, pool_height: int = 2, pool_width: int = 2, stride: int = 2) -> DataFrame:
    """Per-channel window maxima of every image tensor."""
    return ops.max_pool(_images(spark, root), pool_height, pool_width, stride)


def max_pool_gradients(spark: SparkSession, root: str, pool_height: int = 2, pool_width: int = 2, stride: int = 2) -> DataFrame:
    """Unit upstream gradient routed back through max pooling."""
    return ops.max_pool_gradients(_images(spark, root), pool_height, pool_width, stride)


def extract_patches(spark: SparkSession, root: str, field_height: int = 3, field_width: int = 3, padding: int = 1, stride: int = 1) -> DataFrame:
    """One row per sliding window of every image tensor."""
    return ops.extract_patches(_images(spark, root), field_height, field_width, padding, stride)


def fold_patches(spark: SparkSession, root: str) -> DataFrame:
    """Patches of every image folded back, overlaps summed."""
    images = _images(spark, root)
    patches = ops.extract_patches(images)
    return ops.fold_patches(patches, images.select("image_id", "height", "width"))
