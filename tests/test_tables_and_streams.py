"""Image catalog, quarantine and streaming jobs on small tables built here,
with odd rows: truncated, empty and non-image files, re-uploads, upper-case
extensions, 1x1 images, padded ids and repeated rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest

from tests.oracle import _close, _norm, _sort_key
from verdure.functions import codecs
from verdure.plans import images, labels
from verdure.streaming import jobs

T0 = dt.datetime(2026, 5, 1, 12, 0, 0)
BASE = "file:/data/images"


def _write(root: str, name: str, pdf: pd.DataFrame) -> None:
    import pyarrow as pa
    import pyarrow.parquet as pq

    pdf = pdf.copy()
    for c in pdf.columns:
        if pd.api.types.is_datetime64_any_dtype(pdf[c]):
            pdf[c] = pdf[c].dt.tz_localize("UTC") if pdf[c].dt.tz is None else pdf[c]
    table = pa.Table.from_pandas(pdf, preserve_index=False)
    pq.write_table(table, os.path.join(root, f"{name}.parquet"), coerce_timestamps="us", allow_truncated_timestamps=True)


@pytest.fixture(scope="module")
def mini_root():
    import tempfile

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rng = np.random.default_rng(0)

    def rgb(h, w):
        return rng.integers(0, 256, (h, w, 3)).astype(np.uint8)

    files = [
        (f"{BASE}/trn001.bmp", T0, codecs.encode_bmp(rgb(3, 2))),
        (f"{BASE}/trn002.png", T0, codecs.encode_png(rng.integers(0, 256, (4, 5, 1)).astype(np.uint8), 0)),
        (f"{BASE}/reupload/trn002.png", T0 + dt.timedelta(days=2),
         codecs.encode_png(rng.integers(0, 256, (4, 5, 4)).astype(np.uint8), 6)),
        (f"{BASE}/trn003.BMP", T0, codecs.encode_bmp(rgb(1, 1))),
        (f"{BASE}/trn004.bmp", T0, codecs.encode_bmp(rgb(6, 6))[:-7]),
        (f"{BASE}/trn005.bmp", T0, b""),
        # made-up text file standing in for a stray upload
        (f"{BASE}/upload_notes.txt", T0, b"revision notes, not an image"),
        (f"{BASE}/xyz999.bmp", T0, codecs.encode_bmp(rgb(2, 2))),
        (f"{BASE}/a/trn006.bmp", T0, codecs.encode_bmp(rgb(2, 3))),
        (f"{BASE}/b/trn006.bmp", T0, codecs.encode_bmp(rgb(2, 3))),
    ]
    _write(root, "image_files", pd.DataFrame({
        "path": [f[0] for f in files],
        "modified_at": [f[1] for f in files],
        "length": [len(f[2]) for f in files],
        "content": [f[2] for f in files],
    }))
    lab = [
        ("trn001", 1, 0, 0, 0, T0), ("trn001", 1, 0, 0, 0, T0),  # repeated row
        (" trn002\t", 0, 0, 1, 0, T0), ("trn002", 0, 0, 0, 1, T0 + dt.timedelta(days=1)),  # revision
        ("trn003", 0, 1, 0, 0, T0), ("trn004", 0, 0, 1, 0, T0), ("trn005", 1, 0, 0, 0, T0),
        ("trn006", 0, 0, 0, 1, T0), ("trn007", 0, 1, 0, 0, T0),
        ("trn008", 1, 1, 0, 0, T0), ("   ", 1, 0, 0, 0, T0), ("trn009", None, 0, 0, 1, T0),
        ("trn010", 1, 0, 0, 0, T0), ("trn010", 0, 1, 0, 0, T0),  # tied revision
    ]
    _write(root, "leaf_labels", pd.DataFrame(lab, columns=["image_id", "healthy", "multiple_diseases", "rust", "scab", "labelled_at"]).astype(
        {"healthy": "Int32", "multiple_diseases": "Int32", "rust": "Int32", "scab": "Int32"}))
    _write(root, "test_manifest", pd.DataFrame({"image_id": ["tst001", "tst001 "], "listed_at": [T0, T0]}))
    return root


def test_decode_catalog_and_quarantine(spark, mini_root):
    dec = {r.image_id: r for r in images.decode_image_files(spark, mini_root).collect()}
    assert set(dec) == {"trn001", "trn002", "trn003", "trn006", "xyz999"}
    assert dec["trn002"].path.endswith("reupload/trn002.png") and dec["trn002"].source_channels == 4
    assert dec["trn006"].path == f"{BASE}/b/trn006.bmp"
    assert (dec["trn003"].height, dec["trn003"].width, len(dec["trn003"].pixels)) == (1, 1, 3)
    q = {r.path: r.reason for r in images.quarantine_image_files(spark, mini_root).collect()}
    assert q == {
        f"{BASE}/trn002.png": "superseded",
        f"{BASE}/trn004.bmp": "corrupt",
        f"{BASE}/trn005.bmp": "empty",
        f"{BASE}/upload_notes.txt": "not_image",
        f"{BASE}/xyz999.bmp": "unknown_id",
        f"{BASE}/a/trn006.bmp": "superseded",
    }
    missing = {(r.manifest, r.image_id): r.reason for r in images.missing_image_report(spark, mini_root).collect()}
    assert missing == {
        ("labelled", "trn004"): "undecodable",
        ("labelled", "trn005"): "undecodable",
        ("labelled", "trn007"): "no_file",
        ("test", "tst001"): "no_file",
    }
    tm = images.ingest_test_manifest(spark, mini_root).collect()
    assert [(r.image_id, r.copies, r.has_image) for r in tm] == [("tst001", 2, False)]


def test_label_quarantine_reasons(spark, mini_root):
    cur = {r.image_id: r for r in labels.ingest_labels(spark, mini_root).collect()}
    assert cur["trn002"].label == 3 and cur["trn002"].revisions == 2
    assert "trn010" not in cur and "trn008" not in cur
    q = sorted((r.image_id, r.reason, r.copies) for r in labels.quarantine_label_rows(spark, mini_root).collect())
    assert q == [("   ", "blank_id", 1), ("trn008", "not_one_hot", 1), ("trn009", "null_indicator", 1),
                 ("trn010", "tied_revision", 1), ("trn010", "tied_revision", 1)]


def _same(a, b):
    cols = a.columns
    ra = sorted([tuple(_norm(r[c]) for c in cols) for r in a.collect()], key=_sort_key)
    rb = sorted([tuple(_norm(r[c]) for c in cols) for r in b.select(*cols).collect()], key=_sort_key)
    assert len(ra) == len(rb)
    for x, y in zip(ra, rb):
        assert _close(x, y, 1e-9, 1e-9), (x, y)


def _split_table(src_root: str, name: str, dest: str, parts: int, seed: int) -> list[str]:
    """Shuffle a table's rows into ``parts`` files, as if delivered in pieces."""
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"{name}_{i}.parquet")
        pq.write_table(table.take(idx[i::parts]), p)
        paths.append(p)
    return paths


def test_label_stream_resumes_and_equals_batch(spark, odd, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    parts = _split_table(odd, "leaf_labels", staged, 4, seed=7)
    state = os.path.join(scratch_dir, "state")
    for p in parts[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    jobs.stream_label_upserts(spark, odd, source_dir=landing, state_dir=state, max_files=1)
    for p in parts[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    resumed = jobs.stream_label_upserts(spark, odd, source_dir=landing, state_dir=state, max_files=1)
    _same(resumed, labels.ingest_labels(spark, odd))


def test_decode_stream_equals_batch(spark, mini_root, scratch_dir):
    src = os.path.join(scratch_dir, "files")
    os.makedirs(src)
    _split_table(mini_root, "image_files", src, 3, seed=5)
    out = jobs.stream_decode_new_files(spark, mini_root, source_dir=src, state_dir=os.path.join(scratch_dir, "s"), max_files=1)
    _same(out, images.decode_image_files(spark, mini_root))


def test_image_folder_source_decodes_like_the_table(spark, scratch_dir):
    from verdure.sources import images as image_source

    rng = np.random.default_rng(3)
    folder = os.path.join(scratch_dir, "imgs")
    os.makedirs(os.path.join(folder, "sub"))
    pics = {"a1": rng.integers(0, 256, (3, 4, 3)).astype(np.uint8), "b2": rng.integers(0, 256, (2, 2, 3)).astype(np.uint8)}
    with open(os.path.join(folder, "a1.bmp"), "wb") as fh:
        fh.write(codecs.encode_bmp(pics["a1"]))
    with open(os.path.join(folder, "sub", "b2.png"), "wb") as fh:
        fh.write(codecs.encode_png(pics["b2"], 2))
    with open(os.path.join(folder, "broken.bmp"), "wb") as fh:
        fh.write(codecs.encode_bmp(pics["a1"])[:-4])
    files = image_source.read_image_folder(spark, folder)
    decoded = {r.image_id: r for r in image_source.decode_current(files, materialize=False).collect()}
    assert set(decoded) == {"a1", "b2"}
    for k, rgb in pics.items():
        assert decoded[k].pixels == rgb.tobytes()


def test_class_exemplars_and_labelled_images(spark, mini_root):
    ex = {r.class_id: (r.image_id, r.height, r.width) for r in images.class_exemplars(spark, mini_root).collect()}
    # rust's only image (trn004) is truncated, so that class has no exemplar
    assert ex == {0: ("trn001", 3, 2), 1: ("trn003", 1, 1), 3: ("trn002", 4, 5)}
    table = {r.image_id: r.label for r in images.labelled_image_table(spark, mini_root).collect()}
    assert table == {"trn001": 0, "trn002": 3, "trn003": 1, "trn006": 3}
