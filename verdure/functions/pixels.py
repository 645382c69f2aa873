"""NumPy kernels for one image or tensor, run inside Arrow-batched tasks.

Images are ``uint8`` arrays shaped (height, width, 3) in RGB order; tensors
are ``float64`` arrays shaped (channels, height, width).  Every kernel is a
pure function of its inputs, so Spark may retry or reorder tasks freely.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from verdure.classes import CHANNEL_MEAN, CHANNEL_STD

MEAN = np.array(CHANNEL_MEAN, dtype=np.float64)
STD = np.array(CHANNEL_STD, dtype=np.float64)


def to_image(height: int, width: int, pixels: bytes) -> np.ndarray:
    return np.frombuffer(pixels, dtype=np.uint8).reshape(int(height), int(width), 3)


def to_bytes(img: np.ndarray) -> bytes:
    return np.ascontiguousarray(img, dtype=np.uint8).tobytes()


def round_clip(x: np.ndarray) -> np.ndarray:
    """Round half up and saturate to 0..255."""
    x = x + 0.5
    return np.clip(np.floor(x, out=x), 0, 255, out=x).astype(np.uint8)


#: Every value a pixel can have: what depends on the value alone is worked out for
#: these and looked up for each pixel.
LEVELS = np.arange(256, dtype=np.uint8)


# ------------------------------------------------------------ resampling


def _cubic(d: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(d)
    return np.where(
        x <= 1,
        (a + 2) * x**3 - (a + 3) * x**2 + 1,
        np.where(x < 2, a * x**3 - 5 * a * x**2 + 8 * a * x - 4 * a, 0.0),
    )


def _triangle(d: np.ndarray) -> np.ndarray:
    return np.clip(1.0 - np.abs(d), 0.0, None)


def resample_weights(n_in: int, n_out: int, kernel) -> np.ndarray:
    """(n_out, n_in) weights: output x samples source centre
    (x + 0.5) * n_in / n_out - 0.5; the kernel is stretched by the scale
    when shrinking; taps outside the image are dropped and renormalised."""
    scale = n_in / n_out
    stretch = max(scale, 1.0)
    centres = (np.arange(n_out) + 0.5) * scale - 0.5
    d = (np.arange(n_in)[None, :] - centres[:, None]) / stretch
    w = kernel(d)
    total = w.sum(axis=1, keepdims=True)
    total[total == 0] = 1.0
    return w / total


@lru_cache(maxsize=256)
def resample_taps(n_in: int, n_out: int, method: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """:func:`resample_weights` without its zeros: for each tap, the input position
    of every output position, and its weight."""
    weights = resample_weights(n_in, n_out, {"bicubic": _cubic, "bilinear": _triangle}[method])
    taps = np.count_nonzero(weights, axis=1).max()
    at = np.sort(np.argsort(weights == 0, axis=1, kind="stable")[:, :taps], axis=1)
    return [(at[:, k].copy(), weights[np.arange(n_out), at[:, k]][:, None]) for k in range(taps)]


def _resample_rows(x: np.ndarray, n_out: int, method: str) -> np.ndarray:
    """``x`` (rows, values) with ``n_out`` rows."""
    out = np.zeros((n_out, x.shape[1]))
    for at, weight in resample_taps(len(x), n_out, method):
        part = x[at]
        part *= weight
        out += part
    return out


def resize(img: np.ndarray, height: int, width: int, method: str = "bicubic") -> np.ndarray:
    """Resize to exactly (height, width), ignoring the aspect ratio."""
    h, w, _ = img.shape
    if method == "nearest":
        ys = np.minimum(np.floor((np.arange(height) + 0.5) * h / height).astype(int), h - 1)
        xs = np.minimum(np.floor((np.arange(width) + 0.5) * w / width).astype(int), w - 1)
        return img[ys][:, xs]
    # Not as matrix products: their threads would compete with Spark's tasks.
    columns = np.ascontiguousarray(img.transpose(1, 0, 2), dtype=np.float64)
    along_w = _resample_rows(columns.reshape(w, -1), width, method).reshape(width, h, 3)
    rows = np.ascontiguousarray(along_w.transpose(1, 0, 2)).reshape(h, -1)
    return round_clip(_resample_rows(rows, height, method).reshape(height, width, 3))


def short_side_size(height: int, width: int, size: int) -> tuple[int, int]:
    if height <= width:
        return size, (size * width) // height
    return (size * height) // width, size


# ------------------------------------------------------------ geometry


def flip(img: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    out = img
    if horizontal:
        out = out[:, ::-1]
    if vertical:
        out = out[::-1]
    return np.ascontiguousarray(out)


def roll(img: np.ndarray, ox: int, oy: int) -> np.ndarray:
    """Circular shift right by ``ox`` and down by ``oy``."""
    return np.roll(img, (oy, ox), axis=(0, 1))


def _rotation_sources(h: int, w: int, angle_deg: float, hflip: bool = False, vflip: bool = False):
    t = math.radians(angle_deg)
    c, s = math.cos(t), math.sin(t)
    cx, cy = w / 2.0, h / 2.0
    dx = (np.arange(w)[None, :] + 0.5 - cx)[:, :: -1 if hflip else 1]
    dy = (np.arange(h)[:, None] + 0.5 - cy)[:: -1 if vflip else 1]
    return cx + dx * c - dy * s, cy + dx * s + dy * c


def source_positions(h: int, w: int, angle_deg: float, hflip: bool = False, vflip: bool = False) -> np.ndarray:
    """Where each pixel of the rotated and then mirrored image comes from: a position
    in the flat image, or ``h * w`` for pixels from outside."""
    sx, sy = _rotation_sources(h, w, angle_deg, hflip, vflip)
    outside = (sx < 0) | (sx >= w) | (sy < 0) | (sy >= h)
    at = sy.astype(np.intp)
    at *= w
    at += sx.astype(np.intp)
    at[outside] = h * w
    return at


def rotate_nearest(img: np.ndarray, angle_deg: float) -> np.ndarray:
    """Counter-clockwise rotation about the centre, same canvas, black fill."""
    h, w, _ = img.shape
    with_black = np.concatenate([img.reshape(h * w, 3), np.zeros((1, 3), np.uint8)])
    return with_black.take(source_positions(h, w, angle_deg), axis=0)


def rotate_bilinear(img: np.ndarray, angle_deg: float) -> np.ndarray:
    """As :func:`rotate_nearest`, interpolating between the four nearest
    pixel centres; positions outside the image count as black."""
    h, w, _ = img.shape
    sx, sy = _rotation_sources(h, w, angle_deg)
    u, v = sx - 0.5, sy - 0.5
    x0, y0 = np.floor(u).astype(int), np.floor(v).astype(int)
    fx, fy = (u - x0)[..., None], (v - y0)[..., None]
    src = img.astype(np.float64)

    def at(yy, xx):
        ok = (xx >= 0) & (xx < w) & (yy >= 0) & (yy < h)
        vals = np.zeros((h, w, 3))
        vals[ok] = src[yy[ok], xx[ok]]
        return vals

    out = (
        at(y0, x0) * (1 - fx) * (1 - fy)
        + at(y0, x0 + 1) * fx * (1 - fy)
        + at(y0 + 1, x0) * (1 - fx) * fy
        + at(y0 + 1, x0 + 1) * fx * fy
    )
    return round_clip(out)


# ------------------------------------------------------------ colour


def _grey_mean(counts: np.ndarray, levels: np.ndarray) -> float:
    """The rounded mean grey of an image that has every level ``counts`` times in each
    channel, after each level was replaced by the one in ``levels``."""
    red, green, blue = (counts @ levels.astype(np.int64)).tolist()
    size = int(counts[0].sum())
    return float((299 * red + 587 * green + 114 * blue + 500 * size) // (1000 * size))


def jittered_levels(counts: np.ndarray, brightness: float, contrast: float, brightness_first: bool) -> np.ndarray:
    """What :func:`color_jitter` makes of each level, in an image with these counts
    (channels, 256)."""
    bright = round_clip(LEVELS * brightness)
    grey = _grey_mean(counts, bright if brightness_first else LEVELS)
    contrasted = round_clip(grey + contrast * (LEVELS - grey))
    return contrasted[bright] if brightness_first else bright[contrasted]


def level_counts(planes: np.ndarray) -> np.ndarray:
    """How often each channel of ``planes`` (channels, pixels) has each level."""
    return np.stack([np.bincount(plane, minlength=256) for plane in planes])


def color_jitter(img: np.ndarray, brightness: float, contrast: float, brightness_first: bool) -> np.ndarray:
    return jittered_levels(level_counts(img.reshape(-1, 3).T), brightness, contrast, brightness_first)[img]


# ------------------------------------------------------------ filters


def reflect101(idx: np.ndarray, n: int) -> np.ndarray:
    """Mirror without repeating the edge: -1 -> 1, n -> n - 2."""
    if n == 1:
        return np.zeros_like(idx)
    p = 2 * n - 2
    i = np.mod(idx, p)
    return np.where(i >= n, p - i, i)


def reflect_edge(idx: np.ndarray, n: int) -> np.ndarray:
    """Mirror repeating the edge: -1 -> 0, n -> n - 1 (period 2n)."""
    i = np.mod(idx, 2 * n)
    return np.where(i >= n, 2 * n - 1 - i, i)


def box_filter(img: np.ndarray, size: int = 6, divisor: float = 25.0, anchor: int = 3) -> np.ndarray:
    """Per-channel sum over a size x size window anchored at ``anchor``,
    divided by ``divisor``, rounded and saturated (mirrored border)."""
    h, w, _ = img.shape
    rows = reflect101(np.arange(-anchor, h + size - anchor - 1), h)
    cols = reflect101(np.arange(-anchor, w + size - anchor - 1), w)
    padded = img.astype(np.int64)[rows][:, cols]
    sums = sliding_window_view(padded, (size, size), axis=(0, 1)).sum(axis=(-2, -1))
    return round_clip(sums / divisor)


def to_tensor(img: np.ndarray) -> np.ndarray:
    """uint8 HWC to float CHW in [0, 1]."""
    return img.astype(np.float64).transpose(2, 0, 1) / 255.0


def normalize(t: np.ndarray) -> np.ndarray:
    return (t - MEAN[:, None, None]) / STD[:, None, None]


#: The normalised value of every level, by channel.
NORMALIZED = normalize(to_tensor(np.repeat(LEVELS, 3).reshape(256, 1, 3)))[:, :, 0]


def level_planes(img: np.ndarray) -> np.ndarray:
    """The levels of ``img`` as (3, pixels + 1); the last pixel is black.  Many views
    of one image are quick to take from them."""
    h, w, _ = img.shape
    planes = np.zeros((3, h * w + 1), dtype=np.uint8)
    planes[:, :-1] = img.reshape(h * w, 3).T
    return planes


def denormalize(t: np.ndarray, rescale: bool = False) -> np.ndarray:
    """Normalised CHW tensor back to uint8 HWC, truncating."""
    v = t * STD[:, None, None] + MEAN[:, None, None]
    if rescale:
        v = rescale_unit(v)
    return np.floor(np.clip(255.0 * v, 0, 255)).astype(np.uint8).transpose(1, 2, 0)


def rescale_unit(t: np.ndarray) -> np.ndarray:
    lo, hi = float(t.min()), float(t.max())
    if hi == lo:
        return np.zeros_like(t)
    return (t - lo) / (hi - lo)


def chroma_histogram(t: np.ndarray, bins: int = 12, scale: float = 20.0) -> np.ndarray:
    """Features of a normalised tensor for a linear classifier: how its pixels
    spread over the shares of red and green in their colour, whatever their
    brightness.  Nearly black pixels have no colour and are left out."""
    v = t * STD[:, None, None]
    v += MEAN[:, None, None]
    np.clip(v, 0, 1, out=v)
    total = v.sum(axis=0)
    dark = total <= 0.05
    total[dark] = 1
    share = [np.minimum((v[c] / total * bins).astype(np.int64), bins - 1) for c in (0, 1)]
    cell = share[0] * bins + share[1]
    cell[dark] = bins * bins
    counts = np.bincount(cell.ravel(), minlength=bins * bins + 1)[:-1]
    return scale * np.sqrt(counts / max(1, counts.sum()))


def clamp_channels(t: np.ndarray) -> np.ndarray:
    lo = (-MEAN / STD)[:, None, None]
    hi = ((1.0 - MEAN) / STD)[:, None, None]
    return np.minimum(np.maximum(t, lo), hi)


# The fixed gentle blur: centre weight 188, edge neighbours 2, corners 1, over 200.
GENTLE_KERNEL = np.array([[1, 2, 1], [2, 188, 2], [1, 2, 1]], dtype=np.float64) / 200.0


def gentle_blur(t: np.ndarray) -> np.ndarray:
    c, h, w = t.shape
    padded = np.zeros((c, h + 2, w + 2))
    padded[:, 1:-1, 1:-1] = t
    out = np.zeros_like(t)
    for i in range(3):
        for j in range(3):
            out += GENTLE_KERNEL[i, j] * padded[:, i: i + h, j: j + w]
    return out


def gaussian_taps(sigma: float) -> np.ndarray:
    r = int(math.floor(4 * sigma + 0.5))
    i = np.arange(-r, r + 1, dtype=np.float64)
    t = np.exp(-(i**2) / (2 * sigma * sigma))
    return t / t.sum()


def gaussian_blur(t: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    taps = gaussian_taps(sigma)
    r = len(taps) // 2
    c, h, w = t.shape
    rows = reflect_edge(np.arange(-r, h + r), h)
    tmp = sum(taps[k] * t[:, rows[k: k + h], :] for k in range(2 * r + 1))
    cols = reflect_edge(np.arange(-r, w + r), w)
    return sum(taps[k] * tmp[:, :, cols[k: k + w]] for k in range(2 * r + 1))


# ------------------------------------------------------------ conv / pool


def rule_filter_bank(filters: int = 4, channels: int = 3, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Deterministic filter bank: w at flat index q is ((7q + 3) mod 11 - 5) / 8
    and bias b[f] = (f - 1) / 8; both exact in binary."""
    q = np.arange(filters * channels * size * size)
    w = (((7 * q + 3) % 11) - 5) / 8.0
    b = (np.arange(filters) - 1) / 8.0
    return w.reshape(filters, channels, size, size), b


def conv_out_size(n: int, k: int, pad: int, stride: int) -> int:
    return (n + 2 * pad - k) // stride + 1


def _windows(x: np.ndarray, kh: int, kw: int, pad: int, stride: int) -> np.ndarray:
    """(C, H', W', kh, kw) view of the zero-padded input."""
    xp = np.pad(x, ((0, 0), (pad, pad), (pad, pad)))
    v = sliding_window_view(xp, (kh, kw), axis=(1, 2))
    return v[:, ::stride, ::stride]


def conv_forward(x: np.ndarray, w: np.ndarray, b: np.ndarray, stride: int = 1, pad: int = 1) -> np.ndarray:
    """Cross-correlation plus bias (no kernel flip), zero padding."""
    f, c, kh, kw = w.shape
    win = _windows(x, kh, kw, pad, stride)
    ho = conv_out_size(x.shape[1], kh, pad, stride)
    wo = conv_out_size(x.shape[2], kw, pad, stride)
    win = win[:, :ho, :wo]
    return np.einsum("cyxij,fcij->fyx", win, w) + b[:, None, None]


def conv_backward(x: np.ndarray, w: np.ndarray, dout: np.ndarray, stride: int = 1, pad: int = 1):
    """(dx, dw, db) for one image given the upstream gradient."""
    f, c, kh, kw = w.shape
    ho, wo = dout.shape[1:]
    win = _windows(x, kh, kw, pad, stride)[:, :ho, :wo]
    dw = np.einsum("fyx,cyxij->fcij", dout, win)
    db = dout.sum(axis=(1, 2))
    h, wd = x.shape[1:]
    dxp = np.zeros((c, h + 2 * pad, wd + 2 * pad))
    contrib = np.einsum("fyx,fcij->cyxij", dout, w)
    for i in range(kh):
        for j in range(kw):
            dxp[:, i: i + stride * ho: stride, j: j + stride * wo: stride] += contrib[:, :, :, i, j]
    return dxp[:, pad: pad + h, pad: pad + wd], dw, db


def rule_upstream(filters: int, ho: int, wo: int) -> np.ndarray:
    """Deterministic upstream gradient ((3f + y + 2x) mod 5 - 2) / 4."""
    f, y, x = np.meshgrid(np.arange(filters), np.arange(ho), np.arange(wo), indexing="ij")
    return (((3 * f + y + 2 * x) % 5) - 2) / 4.0


def max_pool(x: np.ndarray, ph: int, pw: int, stride: int) -> np.ndarray | None:
    c, h, w = x.shape
    if h < ph or w < pw:
        return None
    ho, wo = (h - ph) // stride + 1, (w - pw) // stride + 1
    win = sliding_window_view(x, (ph, pw), axis=(1, 2))[:, ::stride, ::stride][:, :ho, :wo]
    return win.max(axis=(-2, -1))


def max_pool_backward(x: np.ndarray, dout: np.ndarray, ph: int, pw: int, stride: int) -> np.ndarray:
    """Route each window's gradient to its maximum.  Tiling windows split a
    tie equally; otherwise the first maximum in row-major order takes all."""
    c, h, w = x.shape
    ho, wo = dout.shape[1:]
    tiling = stride == ph == pw and h % ph == 0 and w % pw == 0
    win = sliding_window_view(x, (ph, pw), axis=(1, 2))[:, ::stride, ::stride][:, :ho, :wo]
    flat = win.reshape(c, ho, wo, ph * pw)
    mx = flat.max(axis=-1, keepdims=True)
    if tiling:
        hit = (flat == mx).astype(np.float64)
        share = hit / hit.sum(axis=-1, keepdims=True)
    else:
        share = np.zeros_like(flat)
        first = flat.argmax(axis=-1)
        np.put_along_axis(share, first[..., None], 1.0, axis=-1)
    share = share * dout[..., None]
    dx = np.zeros_like(x)
    share = share.reshape(c, ho, wo, ph, pw)
    for i in range(ph):
        for j in range(pw):
            dx[:, i: i + stride * ho: stride, j: j + stride * wo: stride] += share[:, :, :, i, j]
    return dx


def extract_patches(x: np.ndarray, fh: int, fw: int, pad: int, stride: int) -> np.ndarray:
    """(H', W', C*fh*fw) patches in (c, dy, dx) element order."""
    c = x.shape[0]
    ho = conv_out_size(x.shape[1], fh, pad, stride)
    wo = conv_out_size(x.shape[2], fw, pad, stride)
    if ho < 1 or wo < 1:  # the window exceeds the padded image
        return np.zeros((0, 0, c * fh * fw))
    win = _windows(x, fh, fw, pad, stride)[:, :ho, :wo]  # (C, H', W', fh, fw)
    return win.transpose(1, 2, 0, 3, 4).reshape(ho, wo, c * fh * fw)


def fold_patches(patches: np.ndarray, c: int, h: int, w: int, fh: int, fw: int, pad: int, stride: int) -> np.ndarray:
    """Sum (H', W', C*fh*fw) patches back into a (C, h, w) image."""
    ho, wo = patches.shape[:2]
    p = patches.reshape(ho, wo, c, fh, fw)
    out = np.zeros((c, h + 2 * pad, w + 2 * pad))
    for i in range(fh):
        for j in range(fw):
            out[:, i: i + stride * ho: stride, j: j + stride * wo: stride] += p[:, :, :, i, j].transpose(2, 0, 1)
    return out[:, pad: pad + h, pad: pad + w]
