"""Per-file BMP and PNG decoding, used inside Arrow-batched Spark tasks.

A file is usable only when its content decodes completely: a BMP needs its
full pixel array, a PNG needs valid chunk checksums, an end chunk and a
zlib stream that inflates to exactly the expected scanlines.  Supported:
uncompressed 24- and 32-bit BMP (bottom-up or top-down) and non-interlaced
8- or 16-bit PNG in grey, grey+alpha, RGB, RGBA and palette modes.

Output pixels are RGB, rows top to bottom, each row left to right; grey is
copied to all three channels and alpha is dropped.
"""

from __future__ import annotations

import struct
import zlib
from typing import NamedTuple

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
BMP_SIGNATURE = b"BM"

# status values
OK = "ok"
EMPTY = "empty"
NOT_IMAGE = "not_image"
CORRUPT = "corrupt"


class Probe(NamedTuple):
    status: str
    format: str | None = None
    height: int | None = None
    width: int | None = None
    source_channels: int | None = None


class Decoded(NamedTuple):
    format: str
    height: int
    width: int
    source_channels: int
    rgb: np.ndarray  # uint8, shape (height, width, 3)


class CorruptImage(ValueError):
    pass


def sniff(content: bytes | None) -> str:
    if content is None or len(content) == 0:
        return EMPTY
    if content[:2] == BMP_SIGNATURE:
        return "bmp"
    if content[:8] == PNG_SIGNATURE:
        return "png"
    return NOT_IMAGE


# ---------------------------------------------------------------- BMP


def _bmp_header(b: bytes):
    if len(b) < 54:
        raise CorruptImage("short header")
    offset = struct.unpack_from("<I", b, 10)[0]
    dib = struct.unpack_from("<I", b, 14)[0]
    if dib < 40:
        raise CorruptImage("unsupported header")
    width, height = struct.unpack_from("<ii", b, 18)
    bpp = struct.unpack_from("<H", b, 28)[0]
    compression = struct.unpack_from("<I", b, 30)[0]
    if width <= 0 or height == 0 or bpp not in (24, 32) or compression not in (0, 3):
        raise CorruptImage("unsupported layout")
    stride = ((width * bpp + 31) // 32) * 4
    rows = abs(height)
    if len(b) < offset + stride * rows:
        raise CorruptImage("truncated pixel array")
    return offset, width, height, bpp, stride


def _decode_bmp(b: bytes, pixels: bool) -> Decoded | Probe:
    offset, width, height, bpp, stride = _bmp_header(b)
    rows = abs(height)
    channels = bpp // 8
    if not pixels:
        return Probe(OK, "bmp", rows, width, 3 if channels == 3 else 4)
    raw = np.frombuffer(b, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    px = raw[:, : width * channels].reshape(rows, width, channels)
    if height > 0:  # bottom-up rows
        px = px[::-1]
    rgb = px[:, :, [2, 1, 0]]
    return Decoded("bmp", rows, width, 3 if channels == 3 else 4, np.ascontiguousarray(rgb))


# ---------------------------------------------------------------- PNG

_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
#: Bits of a sample that each colour type allows.
_PNG_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}


def _png_chunks(b: bytes):
    pos = 8
    n = len(b)
    while True:
        if pos + 8 > n:
            raise CorruptImage("truncated chunk header")
        length, ctype = struct.unpack_from(">I4s", b, pos)
        end = pos + 8 + length + 4
        if end > n:
            raise CorruptImage("truncated chunk")
        data = b[pos + 8: pos + 8 + length]
        crc = struct.unpack_from(">I", b, pos + 8 + length)[0]
        if zlib.crc32(ctype + data) & 0xFFFFFFFF != crc:
            raise CorruptImage("bad checksum")
        yield ctype, data
        if ctype == b"IEND":
            return
        pos = end


def _paeth(a: int, b: int, c: int) -> int:
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    if pa <= pb and pa <= pc:
        return a
    if pb <= pc:
        return b
    return c


def _unfilter(raw: bytes, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    data = np.frombuffer(raw, dtype=np.uint8).reshape(height, row_bytes + 1)
    out = np.zeros((height, row_bytes), dtype=np.uint8)
    prior = np.zeros(row_bytes, dtype=np.int32)
    for y in range(height):
        ftype = int(data[y, 0])
        line = data[y, 1:].astype(np.int32)
        if ftype == 0:
            cur = line
        elif ftype == 1:  # Sub: running sum per byte position within a pixel
            cur = line.reshape(-1, bpp).cumsum(axis=0).reshape(-1) & 0xFF if row_bytes % bpp == 0 else _seq(line, prior, bpp, 1)
        elif ftype == 2:  # Up
            cur = (line + prior) & 0xFF
        elif ftype in (3, 4):
            cur = _seq(line, prior, bpp, ftype)
        else:
            raise CorruptImage("bad filter")
        out[y] = cur
        prior = cur.astype(np.int32)
    return out


def _seq(line: np.ndarray, prior: np.ndarray, bpp: int, ftype: int) -> np.ndarray:
    cur = [0] * len(line)
    ln = line.tolist()
    pr = prior.tolist()
    for i, v in enumerate(ln):
        a = cur[i - bpp] if i >= bpp else 0
        b = pr[i]
        if ftype == 1:
            pred = a
        elif ftype == 3:
            pred = (a + b) >> 1
        else:
            c = pr[i - bpp] if i >= bpp else 0
            pred = _paeth(a, b, c)
        cur[i] = (v + pred) & 0xFF
    return np.array(cur, dtype=np.int32)


def _unpack(rows: np.ndarray, width: int, depth: int) -> np.ndarray:
    """Samples of 1, 2 or 4 bits, the first in the highest bits; rows are padded to whole bytes."""
    shifts = np.arange(8 - depth, -1, -depth)
    samples = (rows.astype(np.uint8)[:, :, None] >> shifts) & (2**depth - 1)
    return samples.reshape(len(rows), -1)[:, :width]


def _decode_png(b: bytes, pixels: bool) -> Decoded | Probe:
    header = None
    palette = None
    idat = []
    ended = False
    for ctype, data in _png_chunks(b):
        if header is None:
            if ctype != b"IHDR" or len(data) != 13:
                raise CorruptImage("missing header")
            header = struct.unpack(">IIBBBBB", data)
        elif ctype == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(data)
        elif ctype == b"IEND":
            ended = True
    if header is None or not ended or not idat:
        raise CorruptImage("incomplete")
    width, height, depth, ctype, comp, filt, interlace = header
    if width == 0 or height == 0 or comp != 0 or filt != 0 or interlace != 0:
        raise CorruptImage("unsupported layout")
    if ctype not in _PNG_CHANNELS or depth not in _PNG_DEPTHS[ctype] or (ctype == 3 and palette is None):
        raise CorruptImage("unsupported pixel format")
    samples = _PNG_CHANNELS[ctype]
    bpp = max(1, samples * depth // 8)
    row_bytes = (width * samples * depth + 7) // 8
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat))
    except zlib.error as exc:
        raise CorruptImage("bad stream") from exc
    if not inflater.eof or len(raw) != height * (row_bytes + 1):
        raise CorruptImage("short stream")
    source_channels = {0: 1, 4: 2, 2: 3, 6: 4, 3: 3}[ctype]
    if max(raw[:: row_bytes + 1]) > 4:
        raise CorruptImage("bad filter")
    if not pixels and ctype != 3:  # only palette indexes can still be wrong
        return Probe(OK, "png", height, width, source_channels)
    px = _unfilter(raw, height, row_bytes, bpp)
    if depth < 8:
        px = _unpack(px, width, depth)
        if ctype == 0:
            px = px * (255 // (2**depth - 1))
    px = px.reshape(height, width, bpp)
    if depth == 16:  # keep the high byte of each sample
        px = px[:, :, 0::2]
    if ctype == 3:
        idx = px[:, :, 0]
        if idx.max(initial=0) >= len(palette):
            raise CorruptImage("bad palette index")
        if not pixels:
            return Probe(OK, "png", height, width, source_channels)
        rgb = palette[idx]
    elif samples in (1, 2):
        rgb = np.repeat(px[:, :, :1], 3, axis=2)
    else:
        rgb = px[:, :, :3]
    return Decoded("png", height, width, source_channels, np.ascontiguousarray(rgb, dtype=np.uint8))


def probe(content: bytes | None) -> Probe:
    """Classify a file without producing pixels (the content is still
    validated completely)."""
    kind = sniff(content)
    if kind in (EMPTY, NOT_IMAGE):
        return Probe(kind)
    try:
        return (_decode_bmp if kind == "bmp" else _decode_png)(bytes(content), pixels=False)
    except (CorruptImage, struct.error, ValueError):
        return Probe(CORRUPT, kind)


def decode(content: bytes | None) -> Decoded | None:
    """Decode a usable file to RGB pixels; None when it is not usable."""
    kind = sniff(content)
    if kind in (EMPTY, NOT_IMAGE):
        return None
    try:
        return (_decode_bmp if kind == "bmp" else _decode_png)(bytes(content), pixels=True)
    except (CorruptImage, struct.error, ValueError):
        return None


def encode_bmp(rgb: np.ndarray) -> bytes:
    """Encode an RGB uint8 array (H, W, 3) as a 24-bit bottom-up BMP."""
    h, w, _ = rgb.shape
    stride = ((w * 24 + 31) // 32) * 4
    body = np.zeros((h, stride), dtype=np.uint8)
    body[:, : w * 3] = rgb[::-1, :, [2, 1, 0]].reshape(h, w * 3)
    size = 54 + body.size
    header = struct.pack("<2sIHHI", b"BM", size, 0, 0, 54) + struct.pack(
        "<IiiHHIIiiII", 40, w, h, 1, 24, 0, body.size, 2835, 2835, 0, 0
    )
    return header + body.tobytes()


def encode_png(pixels: np.ndarray, color_type: int) -> bytes:
    """Encode 8-bit pixels (H, W, C) as a PNG with filter 0 scanlines."""
    h, w = pixels.shape[:2]
    rows = pixels.reshape(h, -1)
    raw = b"".join(b"\x00" + rows[y].tobytes() for y in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    ihdr = struct.pack(">IIBBBBB", w, h, 8, color_type, 0, 0, 0)
    return PNG_SIGNATURE + chunk(b"IHDR", ihdr) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
