"""Backbone features and saliency maps over the image tables, using the built-in convolutional network of
:mod:`verdure.functions.network` (a user network with the same interface can
be passed instead).  Every per-image computation runs inside Arrow-batched
tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.functions import network as nn
from verdure.functions import pixels as px
from verdure.operators.images import TENSOR_OUT, apply_rowwise
from verdure.plans.images import decode_image_files, labelled_image_table


def extract_backbone_features(spark: SparkSession, root: str, net: nn.Network | None = None, backbone: str = "rule_conv") -> DataFrame:
    """One feature vector per decoded image from the frozen backbone."""
    net = net or nn.rule_network()
    out_type = T.StructType([T.StructField("features", T.ArrayType(T.DoubleType()))])

    def fn(h, w, data):
        if data is None:
            return (None,)
        f = net.features(px.normalize(px.to_tensor(px.to_image(h, w, data))))
        return (None if f is None else f.astype(np.float64),)

    images = decode_image_files(spark, root).select("image_id", "height", "width", "pixels")
    out = apply_rowwise(images, fn, out_type, ["height", "width", "pixels"])
    return out.where(F.col("features").isNotNull()).select("image_id", F.lit(backbone).alias("backbone"), "features")


def explain_saliency_maps(spark: SparkSession, root: str, net: nn.Network | None = None) -> DataFrame:
    """Saliency map of every labelled image for its own label: per pixel the
    largest absolute gradient over channels of that class's score."""
    net = net or nn.rule_network()

    def fn(h, w, data, label):
        if data is None:
            return (None, None, None, None)
        s = nn.saliency(net, px.normalize(px.to_tensor(px.to_image(h, w, data))), int(label))
        if s is None:
            return (None, None, None, None)
        return (1, int(s.shape[0]), int(s.shape[1]), s.ravel())

    rows = labelled_image_table(spark, root).select("image_id", "label", "height", "width", "pixels")
    out = apply_rowwise(rows, fn, TENSOR_OUT, ["height", "width", "pixels", "label"], keep=("image_id", "label"))
    return out.where(F.col("values").isNotNull()).select(
        "image_id", F.col("label").alias("class_id"), "height", "width", F.col("values").alias("saliency")
    )
