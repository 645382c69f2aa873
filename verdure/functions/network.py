"""A small convolutional network for one image: forward pass, class-score
input gradient, saliency and gradient-ascent class visualisation.

Network: convolution with a filter bank (zero padding) -> ReLU -> max
pooling -> global average -> linear head.  Gradients are exact (hand-written
backward passes of each layer), so saliency and class visualisation need no
autograd library.  Tensors are float64 (C, H, W) normalised images.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from verdure.functions import pixels as px


@dataclass(frozen=True)
class Network:
    conv_w: np.ndarray  # (F, C, kh, kw)
    conv_b: np.ndarray  # (F,)
    head_w: np.ndarray  # (K, F)
    head_b: np.ndarray  # (K,)
    pool: int = 2
    stride: int = 1
    pad: int = 1

    def features(self, x: np.ndarray) -> np.ndarray | None:
        a = np.maximum(px.conv_forward(x, self.conv_w, self.conv_b, self.stride, self.pad), 0.0)
        p = px.max_pool(a, self.pool, self.pool, self.pool)
        if p is None:
            return None
        return p.mean(axis=(1, 2))

    def scores(self, x: np.ndarray) -> np.ndarray | None:
        f = self.features(x)
        return None if f is None else self.head_w @ f + self.head_b

    def input_gradient(self, x: np.ndarray, cls: int) -> np.ndarray | None:
        """d score[cls] / d x."""
        z = px.conv_forward(x, self.conv_w, self.conv_b, self.stride, self.pad)
        a = np.maximum(z, 0.0)
        p = px.max_pool(a, self.pool, self.pool, self.pool)
        if p is None:
            return None
        d_p = np.broadcast_to((self.head_w[cls] / (p.shape[1] * p.shape[2]))[:, None, None], p.shape).copy()
        d_a = px.max_pool_backward(a, d_p, self.pool, self.pool, self.pool)
        d_z = d_a * (z > 0)
        dx, _, _ = px.conv_backward(x, self.conv_w, d_z, self.stride, self.pad)
        return dx


def rule_network(filters: int = 8, classes: int = 4) -> Network:
    """The built-in deterministic backbone and head: filter bank and head
    values follow ((7q + 3) mod 11 - 5) / 8 over their flat index q."""
    conv_w, conv_b = px.rule_filter_bank(filters, 3, 3)
    q = np.arange(classes * filters)
    head_w = ((((7 * q + 3) % 11) - 5) / 8.0).reshape(classes, filters)
    return Network(conv_w, conv_b, head_w, np.zeros(classes))


def saliency(net: Network, x: np.ndarray, cls: int) -> np.ndarray | None:
    """Per pixel, the largest absolute input gradient over channels."""
    g = net.input_gradient(x, cls)
    return None if g is None else np.abs(g).max(axis=0)

