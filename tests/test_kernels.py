"""Per-image kernels and codecs against hand-checkable values, brute force
and finite differences (no Spark needed)."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from verdure.functions import codecs, network
from verdure.functions import pixels as px


def test_box_filter_constants():
    assert np.unique(px.box_filter(np.full((5, 7, 3), 100, np.uint8))).tolist() == [144]
    assert np.unique(px.box_filter(np.full((5, 7, 3), 200, np.uint8))).tolist() == [255]


def test_box_filter_matches_brute_force_on_tiny_sides():
    rng = np.random.default_rng(0)
    for h, w in [(1, 1), (1, 4), (2, 3), (5, 7)]:
        img = rng.integers(0, 256, (h, w, 3)).astype(np.uint8)

        def mirror(i, n):
            if n == 1:
                return 0
            while i < 0 or i >= n:
                i = -i if i < 0 else 2 * n - 2 - i
            return i

        want = np.zeros_like(img)
        for y in range(h):
            for x in range(w):
                s = sum(int(img[mirror(y + dy, h), mirror(x + dx, w), c]) for dy in range(-3, 3) for dx in range(-3, 3) for c in [0])
                want[y, x, 0] = min(255, int(np.floor(s / 25 + 0.5)))
        assert (px.box_filter(img)[:, :, 0] == want[:, :, 0]).all()


def test_gentle_blur_edges_and_corners():
    g = px.gentle_blur(np.ones((1, 4, 5)))
    assert g[0, 1, 1] == pytest.approx(1.0)
    assert g[0, 0, 2] == pytest.approx(0.98)
    assert g[0, 0, 0] == pytest.approx(0.965)


def test_gaussian_taps_and_constant():
    assert np.round(px.gaussian_taps(0.5), 6).tolist() == [0.000264, 0.106451, 0.786571, 0.106451, 0.000264]
    assert np.allclose(px.gaussian_blur(np.full((3, 2, 9), 0.3), 1.0), 0.3)


def test_roll_and_inverse():
    row = np.array([[1, 2, 3, 4]], np.uint8)[:, :, None].repeat(3, 2)
    assert px.roll(row, 1, 0)[0, :, 0].tolist() == [4, 1, 2, 3]
    img = np.random.default_rng(1).integers(0, 256, (5, 6, 3)).astype(np.uint8)
    assert (px.roll(px.roll(img, 3, -2), -3, 2) == img).all()


def test_normalise_bounds_and_denormalise_round_trip():
    lo = px.normalize(np.zeros((3, 1, 1)))[:, 0, 0]
    hi = px.normalize(np.ones((3, 1, 1)))[:, 0, 0]
    assert np.round(lo, 4).tolist() == [-2.1179, -2.0357, -1.8044]
    assert np.round(hi, 4).tolist() == [2.2489, 2.4286, 2.64]
    img = np.arange(256, dtype=np.uint8).repeat(3).reshape(16, 16, 3)
    back = px.denormalize(px.normalize(px.to_tensor(img)))
    diff = img.astype(int) - back.astype(int)
    assert set(np.unique(diff)) <= {0, 1}


def test_rescale_constant_gives_zeros():
    assert (px.rescale_unit(np.full((3, 2, 2), 5.0)) == 0).all()
    r = px.rescale_unit(np.arange(12.0).reshape(3, 2, 2))
    assert r.min() == 0 and r.max() == 1


def test_clamp_is_idempotent():
    t = np.random.default_rng(2).normal(0, 5, (3, 4, 4))
    once = px.clamp_channels(t)
    assert (px.clamp_channels(once) == once).all()


def test_flips_rotation_identity():
    img = np.random.default_rng(3).integers(0, 256, (5, 7, 3)).astype(np.uint8)
    assert (px.flip(px.flip(img, True, False), True, False) == img).all()
    assert (px.flip(px.flip(img, False, True), False, True) == img).all()
    assert (px.rotate_nearest(img, 0.0) == img).all()


def test_resize_constant_and_nearest():
    assert np.unique(px.resize(np.full((6, 8, 3), 77, np.uint8), 224, 224)).tolist() == [77]
    img = np.arange(12, dtype=np.uint8).reshape(2, 2, 3)
    up = px.resize(img, 4, 4, "nearest")
    assert (up[0, 0] == img[0, 0]).all() and (up[3, 3] == img[1, 1]).all()
    assert px.short_side_size(24, 36, 224) == (224, 336)
    assert px.short_side_size(36, 24, 224) == (336, 224)


def test_colour_jitter_identity_factors():
    img = np.random.default_rng(4).integers(0, 256, (4, 4, 3)).astype(np.uint8)
    assert (px.color_jitter(img, 1.0, 1.0, True) == img).all()


def test_max_pool_tie_rules():
    x = np.array([[[5, 5], [1, 2]]], float)
    assert px.max_pool_backward(x, np.ones((1, 1, 1)), 2, 2, 2)[0].tolist() == [[0.5, 0.5], [0, 0]]
    x3 = np.array([[[5, 5, 0], [1, 2, 0], [0, 0, 0]]], float)
    assert px.max_pool_backward(x3, np.ones((1, 1, 1)), 2, 2, 2)[0].tolist() == [[1, 0, 0], [0, 0, 0], [0, 0, 0]]
    assert px.max_pool(np.ones((3, 1, 1)), 2, 2, 2) is None


def test_fold_of_patches_counts_windows():
    ones = np.ones((1, 3, 3))
    p = px.extract_patches(ones, 2, 2, 0, 1)
    assert px.fold_patches(p, 1, 3, 3, 2, 2, 0, 1)[0].tolist() == [[1, 2, 1], [2, 4, 2], [1, 2, 1]]


def test_extract_and_fold_are_adjoint():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3, 5, 4))
    p = px.extract_patches(x, 3, 2, 1, 2)
    q = rng.normal(size=p.shape)
    lhs = float((p * q).sum())
    rhs = float((x * px.fold_patches(q, 3, 5, 4, 3, 2, 1, 2)).sum())
    assert lhs == pytest.approx(rhs)


def test_conv_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    w, b = px.rule_filter_bank()
    x = rng.normal(size=(3, 5, 6))
    dout = rng.normal(size=px.conv_forward(x, w, b, 2, 1).shape)
    dx, dw, db = px.conv_backward(x, w, dout, 2, 1)
    eps = 1e-6
    for idx in [(0, 0, 0), (1, 2, 3), (2, 4, 5)]:
        xp = x.copy()
        xp[idx] += eps
        num = ((px.conv_forward(xp, w, b, 2, 1) - px.conv_forward(x, w, b, 2, 1)) * dout).sum() / eps
        assert dx[idx] == pytest.approx(num, rel=1e-4, abs=1e-6)
    wp = w.copy()
    wp[1, 2, 0, 1] += eps
    num = ((px.conv_forward(x, wp, b, 2, 1) - px.conv_forward(x, w, b, 2, 1)) * dout).sum() / eps
    assert dw[1, 2, 0, 1] == pytest.approx(num, rel=1e-4, abs=1e-6)
    assert db.tolist() == pytest.approx(dout.sum(axis=(1, 2)).tolist())


def test_rule_values():
    w, b = px.rule_filter_bank()
    assert w.ravel()[:3].tolist() == [-0.25, 0.625, 0.125]
    assert b.tolist() == [-0.125, 0.0, 0.125, 0.25]
    up = px.rule_upstream(4, 2, 3)
    assert up[1, 1, 2] == ((3 * 1 + 1 + 2 * 2) % 5 - 2) / 4


def test_network_input_gradient_matches_finite_differences():
    net = network.rule_network()
    x = np.random.default_rng(7).normal(size=(3, 6, 8))
    g = net.input_gradient(x, 2)
    eps = 1e-6
    for idx in [(0, 1, 1), (2, 5, 7)]:
        xp = x.copy()
        xp[idx] += eps
        num = (net.scores(xp)[2] - net.scores(x)[2]) / eps
        assert g[idx] == pytest.approx(num, rel=1e-3, abs=1e-6)
    s = network.saliency(net, x, 2)
    assert s.shape == (6, 8) and (s >= 0).all()


def _png_with_filters(rgb: np.ndarray) -> bytes:
    """A PNG whose rows cycle through filter types 0..4 (built for the test)."""
    h, w, c = rgb.shape
    bpp = c
    raw = bytearray()
    prev = np.zeros(w * c, dtype=np.int32)
    for y in range(h):
        line = rgb[y].reshape(-1).astype(np.int32)
        f = y % 5
        out = np.zeros_like(line)
        for i in range(len(line)):
            a = line[i - bpp] if i >= bpp else 0
            b_ = prev[i]
            cc = prev[i - bpp] if i >= bpp else 0
            pred = [0, a, b_, (a + b_) // 2, codecs._paeth(a, b_, cc)][f]
            out[i] = (line[i] - pred) & 0xFF
        raw += bytes([f]) + bytes(out.astype(np.uint8))
        prev = line

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return codecs.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)) + chunk(
        b"IDAT", zlib.compress(bytes(raw))
    ) + chunk(b"IEND", b"")


def test_codecs_round_trip_and_odd_files():
    rng = np.random.default_rng(8)
    rgb = rng.integers(0, 256, (7, 5, 3)).astype(np.uint8)
    assert (codecs.decode(codecs.encode_bmp(rgb)).rgb == rgb).all()
    assert (codecs.decode(codecs.encode_png(rgb, 2)).rgb == rgb).all()
    assert (codecs.decode(_png_with_filters(rgb)).rgb == rgb).all()
    grey = rng.integers(0, 256, (3, 4, 1)).astype(np.uint8)
    d = codecs.decode(codecs.encode_png(grey, 0))
    assert d.source_channels == 1 and (d.rgb == np.repeat(grey, 3, axis=2)).all()
    rgba = rng.integers(0, 256, (2, 2, 4)).astype(np.uint8)
    d = codecs.decode(codecs.encode_png(rgba, 6))
    assert d.source_channels == 4 and (d.rgb == rgba[:, :, :3]).all()
    one = codecs.decode(codecs.encode_bmp(np.array([[[1, 2, 3]]], np.uint8)))
    assert (one.height, one.width) == (1, 1)
    bmp = codecs.encode_bmp(rgb)
    png = codecs.encode_png(rgb, 2)
    assert codecs.probe(bmp[:-5]).status == codecs.CORRUPT
    assert codecs.probe(png[:-3]).status == codecs.CORRUPT
    assert codecs.probe(b"").status == codecs.EMPTY
    # a text file standing in for a stray upload
    assert codecs.probe(b"revision notes, not an image").status == codecs.NOT_IMAGE
    assert codecs.decode(bmp[:-5]) is None


def _png(width, height, depth, color_type, raw, palette=b""):
    """A PNG file of the given scanlines, each with its filter byte."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))

    parts = [chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, 0))]
    if palette:
        parts.append(chunk(b"PLTE", palette))
    return codecs.PNG_SIGNATURE + b"".join([*parts, chunk(b"IDAT", zlib.compress(raw)), chunk(b"IEND", b"")])


def test_png_samples_below_a_byte():
    grey = codecs.decode(_png(3, 2, 2, 0, bytes([0, 0b00011000, 0, 0b11000100])))
    assert grey.rgb[:, :, 0].tolist() == [[0, 85, 170], [255, 0, 85]]
    palette = bytes([9, 8, 7, 1, 2, 3])
    two = codecs.decode(_png(3, 1, 1, 3, bytes([0, 0b01000000]), palette))
    assert two.rgb.tolist() == [[[9, 8, 7], [1, 2, 3], [9, 8, 7]]]


def test_probe_rejects_what_cannot_be_decoded():
    # Both files are deliberately broken for this test.
    bad_filter = _png(2, 1, 8, 0, bytes([7, 1, 2]))
    bad_index = _png(2, 1, 8, 3, bytes([0, 0, 5]), bytes([1, 2, 3]))
    for content in (bad_filter, bad_index):
        assert codecs.decode(content) is None
        assert codecs.probe(content).status == codecs.CORRUPT
