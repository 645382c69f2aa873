"""Corpus operators on small rows made up here: nulls, empty and long texts,
repeated rows, clashing column names and empty tables, each against a direct
computation or an exact round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from verdure.llm import encoding, fingerprints, jaccard_join, language, line_dedup, packing, sharding, token_files, vector_search, warc
from verdure.llm.components import connected_components
from verdure.llm.digests import ids_crc32
from verdure.llm.tokens import tokenizer, vocabulary_path
from verdure.session import work_dir

BYTES, WORDS = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, band int, _first int"


def made_up_texts() -> list[str | None]:
    """Invented words and signs in odd orders; none of it is real text."""
    rng = random.Random(5)
    words = ["ran", "Über", "the", "don't", "ça", "x", "42", "…", "<|endoftext|>", "<|ENDOFTEXT|>", "Σας", "é", "İ,", "数", "a.b,", "\x1c"]
    gaps = [" ", " ", " ", "  ", "\n", "\n\n ", "\t", " .", ", ", "\r\n", " "]
    mixed = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.choice([1, 4, 30]))) for _ in range(60)]
    long = " ".join(rng.choice(["rolling", "hash", "chunk", "of", "words", "."]) for _ in range(30_000))
    return [None, "", " ", "\n", "one", *mixed, long, long[:90_000] + " changed " + long[90_000:], mixed[3], mixed[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k, t, "en", "s", 0, "clash", 1, 2) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS])
def test_ids_equal_those_of_whole_texts(docs, vocabulary):
    library = tokenizer(vocabulary)
    got = {r.doc_id: r.ids for r in encoding.encode(docs, vocabulary).collect()}
    assert got == {k: library.encode(t, add_special_tokens=False).ids for k, t in texts_of(docs).items()}


def test_large_batches_are_sliced_without_loss(spark):
    rows = [(k, f"réponse {k} à « tout » " * (k % 7)) for k in range(2500)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    library = tokenizer(BYTES)
    want = {k: library.encode(t, add_special_tokens=False).ids for k, t in rows}
    assert {r.doc_id: r.ids for r in encoding.encode(df, BYTES).collect()} == want
    assert {r.doc_id: r.ids for r in encoding.encode_by_chunks(df, BYTES).collect()} == want
    sizes = {r.id: r.n for r in jaccard_join.sketches(df, "doc_id", "text", 1, 90).collect()}
    assert sizes == {k: len(set(t.split())) for k, t in rows}


def test_chunk_reuse_gives_exact_ids_and_texts_back(docs, nothing):
    library, texts = tokenizer(BYTES), texts_of(docs)
    got = encoding.decode(encoding.encode_by_chunks(docs, BYTES), BYTES).collect()
    assert {r.doc_id: r.ids for r in got} == {k: library.encode(t, add_special_tokens=False).ids for k, t in texts.items()}
    assert {r.doc_id: r.decoded for r in got} == texts
    assert encoding.encode_by_chunks(nothing, BYTES).count() == 0


def test_ids_cut_inside_a_character_decode_as_the_library_does(spark):
    ids = tokenizer(BYTES).encode("数字", add_special_tokens=False).ids
    df = spark.createDataFrame([(ids[:1],), (ids[1:],), (None,)], "ids array<int>")
    want = [tokenizer(BYTES).decode(x, skip_special_tokens=False) for x in (ids[:1], ids[1:], [])]
    assert [r.decoded for r in encoding.decode(df, BYTES).collect()] == want


def test_packing_holds_every_id_once_without_padding(docs, nothing):
    tokens = encoding.encode(docs, WORDS, end_id=2)
    ids = {r.doc_id: r.ids for r in tokens.collect()}
    back, sequences = defaultdict(dict), defaultdict(list)
    for r in packing.pack(tokens, capacity=64, open_windows=3).collect():
        back[r.doc_id][r.start] = r.ids
        assert r.length == len(r.ids) and r.doc_tokens == len(ids[r.doc_id])
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: [i for _, part in sorted(v.items()) for i in part] for k, v in back.items()} == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    assert packing.pack(encoding.encode(nothing, WORDS)).count() == 0


def test_token_files_keep_order_and_places(spark, docs, nothing, scratch_dir):
    token_files.write(docs, f"{scratch_dir}/tokens", WORDS, end_id=2)
    rows = sorted(token_files.read(spark, f"{scratch_dir}/tokens").withColumn("crc", ids_crc32("ids")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(texts_of(docs))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1].tolist()]
    assert all(r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.ids[-1] == 2 for r in rows)
    token_files.write(nothing, f"{scratch_dir}/none", WORDS, end_id=2)
    assert token_files.read(spark, f"{scratch_dir}/none").count() == 0


def test_shards_are_even_shuffled_and_repeatable(spark, docs, nothing, scratch_dir):
    found = []
    for name in ("one", "two"):
        sharding.write_shards(docs, f"{scratch_dir}/{name}", shards=7, seed=3)
        rows = sharding.read_shards(spark, f"{scratch_dir}/{name}", docs.schema).collect()
        found.append({r.doc_id: (r.shard, r.slot) for r in rows})
        assert {r.doc_id: r.text or "" for r in rows} == texts_of(docs)
    assert found[0] == found[1]
    slots = defaultdict(list)
    for shard, slot in found[0].values():
        slots[shard].append(slot)
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7
    assert [k for k, _ in sorted(found[0].items(), key=lambda x: x[1])] != sorted(found[0])
    sharding.write_shards(nothing, f"{scratch_dir}/none", shards=7)
    assert sharding.read_shards(spark, f"{scratch_dir}/none", docs.schema).count() == 0


def test_archives_give_captures_back(spark, scratch_dir):
    page = "<p>WARC/1.1\r\nContent-Length: 3\r\n\r\n数</p>"  # a payload made up to look like a record
    rows = [(1, "http://a.example/\r\nX: y", page), (9, "http://b.example/", page), (4, None, None), (5, "http://c.example/", ""), (6, "u", "z" * 200_000), (6, "u", "z" * 200_000), (None, "n", "n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/archives")
    found = warc.captures(warc.read_records(spark, f"{scratch_dir}/archives")).collect()
    assert len(found) == len(rows)
    assert Counter((r.metadata.get("page"), r.response.type) for r in found) == Counter(
        {("1", "revisit"): 1, ("9", "response"): 1, ("4", "revisit"): 1, ("5", "response"): 1, ("6", "response"): 1, ("6", "revisit"): 1, (None, "response"): 1}
    )
    by_id = {r.capture_id: r for r in found}
    for r in found:
        holder = by_id[r.response.refers_to] if r.response.refers_to else r
        payload = bytes(holder.response.payload)
        assert r.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert int(r.metadata["payload-length"]) == len(payload) and r.request.record_id
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_records(spark, f"{scratch_dir}/archives").where("type = 'response'").agg(F.sum("payload_bytes")).first()[0] == len(page.encode()) + 200_001


def jaccard_truth(texts: dict[int, str], words: int, threshold: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[k] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    component = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= threshold * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return {k: (len(sets[k]), component[k]) for k in texts}


@pytest.mark.parametrize(("words", "threshold"), [(3, 90), (5, 80)])
def test_similar_components_equal_brute_force(spark, words, threshold):
    rng = random.Random(words)
    base = [[f"w{rng.randrange(400)}" for _ in range(n)] for n in (2, 5, 14, 40, 90, 91, 300, 800)]
    rows = [(100, None), (101, ""), (102, "One two"), (103, "one\ttwo")]
    for k in range(64):  # near copies around the threshold, and chains of them
        own = list(base[k % 8])
        for _ in range(rng.randrange(1 + max(3, len(own) // 40))):
            own[rng.randrange(len(own))] = f"e{rng.randrange(3)}"
        rows.append((k, " ".join(own)))
    texts = {k: t or "" for k, t in rows}
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("band", F.lit(1))
    got = jaccard_join.similar_components(df, words=words, threshold=threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == jaccard_truth(texts, words, threshold)
    assert jaccard_join.similar_components(df.limit(0)).count() == 0


def test_a_common_passage_makes_no_pairs_of_unlinked_documents(spark):
    def passage(name: str, length: int) -> list[str]:
        return [f"{name}{k}" for k in range(length)]

    hub = passage("kept", 200) + passage("replaced", 100)
    rows = [(k, passage("kept", 200) + passage("common", 60) + passage(f"own{k}x", 100)) for k in range(1, 31)]
    docs = spark.createDataFrame([(0, " ".join(hub)), *((k, " ".join(t)) for k, t in rows), (31, " ".join(rows[4][1][:-10]))], "id long, text string")
    spokes = spark.range(1, 32).select("id", F.lit(0).cast("long").alias("hub"), F.lit(27).alias("band"))
    pairs = jaccard_join.pairs_by_difference(spokes, spark.createDataFrame([], "id long, component long"), docs, 5, 80)
    assert [tuple(r) for r in pairs.collect()] == [(5, 31, 27)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(50)] + [(77, 90), (5, 5)], "a long, b long")
    assert {r.id: r.component for r in connected_components(links).collect()} == {**dict.fromkeys(range(51), 0), 77: 77, 90: 77}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(400, 6)), 1).astype("float32")  # coarse values make ties
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(500, None), (501, [float("nan")] * 6), (502, [1.0] * 3), (7, vectors[7].tolist())]
    got = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).collect()
    scaled = np.floor(vectors.astype("float64") * 256).astype("int64")
    want = set()
    for q in range(0, 400, 50):
        best = sorted((-int(s), k) for k, s in enumerate(scaled @ scaled[q]) if k != q)[:5]
        want |= {(q, rank + 1, k, -s) for rank, (s, k) in enumerate(best)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_dual_tree_walk_equals_brute_force(monkeypatch):
    monkeypatch.setattr(vector_search, "LEAF", 16)  # many nodes from few rows
    points = np.random.default_rng(2).integers(-4, 5, size=(600, 4)).astype("float64")  # many ties
    ids = np.arange(600)
    best = vector_search.search(points[::50], ids[::50], points, ids, 5)
    for row, q in enumerate(ids[::50]):
        scores = points @ points[q]
        want = sorted((-scores[k], k) for k in ids if k != q)[:5]
        assert list(zip((-best.scores[row]).tolist(), best.ids[row].tolist(), strict=True)) == want


def test_fingerprints_estimate_common_shingles(spark):
    rng = random.Random(3)
    words = [str(rng.randrange(10**6)) for _ in range(3000)]
    rows = [(k, " ".join(words[: 3000 - k]), " ".join(words[k:])) for k in (0, 300, 1000, 1500)] + [(1, None, ""), (2, "a B", "A  b"), (3, "", "a")]
    df = fingerprints.with_bins(fingerprints.with_bins(spark.createDataFrame(rows, "id int, a string, b string"), "a", "x"), "b", "y")
    got = {r.id: r for r in df.select("id", fingerprints.likeness("x", "y").alias("like"), fingerprints.packed("x").alias("code")).collect()}
    for k in (0, 300, 1000, 1500):
        assert abs(got[k].like - (3000 - 2 * k) / 3000) < 0.13
    assert got[0].like == got[1].like == got[2].like == 1 and got[3].like < 0.15
    assert all(re.fullmatch("[0-9a-f]{256}", r.code) for r in got.values())


def test_each_document_meets_the_next_one(spark):
    rows = [(k * k, f"t{k}") for k in range(60)]
    got = fingerprints.with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "doc_id", ["text"]).collect()
    assert {r.doc_id: r.next_text for r in got} == {k * k: f"t{(k + 1) % 60}" for k in range(60)}


def test_recurring_lines_stay_in_the_first_document_only(spark):
    notice = "Page 7 of this made up notice repeats in many of the invented documents here"
    other = notice.replace("invented", "other")
    rows = [(1, f"own first line here\n{notice}\n\nx"), (2, f"{notice.replace('7', '12')}\nown second line here"), (3, notice), (4, other + "\nkept line of four"), (5, None), (6, ""), (2, "own second line here"), (None, "no key at all")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"template": F.lit(0), "_text": F.lit(1), "of": F.lit(2), "lines_dropped": F.lit(3)})
    got = line_dedup.drop_recurring_lines(df).collect()
    assert sorted((r.doc_id or 0, r.text, r.lines_dropped) for r in got if r.text is not None) == sorted(
        [(1, rows[0][1], 0), (2, "own second line here", 1), (3, "", 1), (4, rows[3][1], 0), (6, "", 0), (2, "own second line here", 0), (0, "no key at all", 0)]
    )
    assert got[0].template == 0 and got[0].of == 2 and len(got) == len(rows)


def test_words_vary_only_in_lines_of_many_documents(spark):
    # Sentences made up here: two that differ in a third of their words, and a notice with a name.
    rows = [(1, "She moved to Paris and worked as a teacher"), (2, "She moved to Paris and worked as a surgeon")]
    names = [f"{a}{b}" for a in "KLMNP" for b in ("aro", "elin", "ivo", "uma", "orr")]
    rows += [(10 + k, f"This made up notice was written for our reader {name}\nown line {name}") for k, name in enumerate(names)]
    got = {r.doc_id: r.text for r in line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows[:3]) | {10 + k: f"own line {name}" for k, name in enumerate(names) if k}


def test_texts_of_very_many_lines(spark):
    text = "\n".join(f"made up line {chr(97 + k % 26)}{'xyz'[k % 3] * (k // 26)}" for k in range(0, 1500)) + "\nshort" * 40_000
    got = line_dedup.drop_recurring_lines(spark.createDataFrame([(1, text), (2, text + "\nown")], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_dropped) for r in got} == {1: (text, 0), 2: ("own", 41_500)}


def test_short_and_unspaced_lines_recur_too(spark):
    # Made-up lines: one word, two words, Chinese and Thai without spaces; blank lines stay.
    shared = ["Les.", "And ornd.", "这是为测试编写的一行文字", "บรรทัดนี้แต่งขึ้น"]
    rows = [(1, "\n".join(shared)), (2, "\n".join([*shared, "", "\r", "\u3000", "own"])), (3, "Les.\r\n\r\n\u3000\nlast")]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: (r.text, r.lines_dropped) for r in got.collect()} == {1: (rows[0][1], 0), 2: ("\n\r\n\u3000\nown", 4), 3: ("\r\n\u3000\nlast", 1)}


def test_rows_of_figures_recur_only_as_they_are(spark):
    # Made-up rows of figures, then made-up notices that differ in their numbers.
    figures = ["12 34 56", "7", "| 1 | 2.5 | 3 | 4 | 5 |", "kg 1 kg 2 kg 3", "10 20 30 40 50 60 70 written beside the figures", "2021年3月4日"]
    notices = ["Page 7 of 12", "Posted on 4 March 2021 by the made up editor at 12:30", "为测试编写的声明2021保留所有权利"]

    def other(lines):
        return [re.sub(r"\d+", lambda m: str(int(m[0]) + 1), line) for line in lines]

    rows = [(1, "\n".join(figures + notices)), (2, "\n".join(other(figures) + other(notices))), (3, "\n".join(figures))]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {1: rows[0][1], 2: "\n".join(other(figures)), 3: ""}


def test_language_on_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1")
    found = language.identify(held, model, host="source").join(held.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("language") == F.col("lang")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None, "de", "a.b.de"), (2, "123 …", "de", None), (3, "Это выдуманный текст для проверки", None, None)], "doc_id long, text string, d string, h string")
    assert [r.language for r in language.identify(odd, model, declared="d", host="h").orderBy("doc_id").collect()] == ["und"] * 3


def test_rare_languages_are_known_and_kept(spark):
    # Two made-up languages, one of them in a single document of 40,001.
    common = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("bana lomi tera suno kavi").alias("text"), F.lit("aa").alias("lang"), F.lit("s").alias("source"))
    rare = spark.createDataFrame([(40_000, "qixu vyzzo wughy jyx " * 9, "zz", "s")], common.schema)
    docs = common.union(rare)
    assert language.fit_text_model(docs)[0] == ["aa", "zz", "und"]
    assert language.keep_known_languages(docs).where("lang = 'zz'").count() == 1


def test_hosts_and_markup_settle_short_texts(spark, sf001):
    model = language.fit_text_model(spark.read.parquet(f"{sf001}/documents.parquet"))
    german = [(k, "der und die ein von zu einer verschenkeit ist das", "de-AT", "www.blatt.de") for k in range(50)]
    french = [(k + 50, "le la des les une pour dans avec quement eauxtion", "fr", "journal.fr") for k in range(50)]
    df = spark.createDataFrame([*german, *french, (200, "n", "de", "www.blatt.de"), (201, "n", "fr", "journal.fr")], "doc_id long, text string, d string, h string")
    got = {r.doc_id: r.language for r in language.identify(df, model, declared="d", host="h").where("doc_id >= 200").collect()}
    assert got == {200: "de", 201: "fr"}


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.stored(stage(spark, before, sf0001), "stage")
        assert after.columns == docs.columns and 0.8 * before.count() <= after.count() <= before.count(), name
        before = after
    assert corpus_pipeline.packed_sequences(spark, before, sf0001).agg(F.countDistinct("doc_id")).first()[0] == before.count()


def test_blocks_of_one_shingle_are_seldom_equal_by_chance():
    hashes = jaccard_join.mixed(np.arange(1, 5001, dtype=np.uint64))
    assert len({int(jaccard_join.sketch(hashes[k : k + 1], 1)[0]) for k in range(5000)}) >= 4998


def test_the_pipeline_keeps_only_its_last_table(spark, sf0001):
    def folders():
        return {name for name in os.listdir(work_dir(spark).removeprefix("file:")) if name.startswith(("language-", "lines-", "near-", "packing-", "sketches-", "spokes-", "pairs-"))}

    before = folders()
    assert corpus_pipeline.run(spark, sf0001).count() > 0
    assert [name.split("-")[0] for name in folders() - before] == ["packing"]
