"""The columns that the corpus jobs return, against plain Python, and each stage
of the corpus pipeline, over a small folder of made-up tables."""

import hashlib
import re
import zlib

import pytest

import corpus_pipeline
from encore.llm import jobs
from test_operators import _lower, _split, _texts

LONG = "A sentence of the house by the river and its people. " * 20_000


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [*_texts(3), LONG, "½ ²", "Mail a.b@mail.example.com now"]
    docs = [(i, t, "en" if i % 2 else None, "web") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    passage = " ".join(_split(texts[3])[:15])
    spark.createDataFrame([(7, passage), (12, passage + " more"), (9, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, "http://a.org/x", "<article><p>Héllo.</article>"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_contamination_columns(spark, folder, texts):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", _lower(t))
    items = {str(r.item_id): split(r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    got = {r.doc_id: r for r in jobs.contamination(spark, folder).collect()}
    assert set(got) == set(texts)
    for i, t in texts.items():
        words, hit, own = split(t), set(), set()
        for name, item in items.items():
            n = min(13, len(item))
            windows = {tuple(item[a : a + n]) for a in range(len(item) - n + 1)} if n else set()
            places = [a for a in range(len(words) - n + 1) if tuple(words[a : a + n]) in windows]
            hit |= {a + k for a in places for k in range(n)}
            own |= {name} if places else set()
        want = (len(words), len(hit), len(own), hashlib.sha256(",".join(sorted(own)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
        row = got[i]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == want, i


def test_shard_columns(spark, folder, texts):
    rows = jobs.shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("rows", None)} and max(r.shard for r in rows) < 40
    assert len({(r.shard, r.slot) for r in rows}) == len(texts)


def test_language_page_and_private_columns(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.languages(spark, folder).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in texts}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not any(map(str.isalpha, t or ""))}
    assert sorted((r.page_id, r.url, r.text, r.n_chars) for r in jobs.page_texts(spark, folder).collect()) == [(1, "http://a.org/x", "Héllo.", 6), (2, None, "", 0)]
    private = {r.doc_id: r for r in jobs.private_spans(spark, folder).collect()}
    last, empty = private[max(texts)], hashlib.sha256(b"").hexdigest()
    assert (last.n_email, last.n_ip, last.n_card, last.n_phone, last.spans) == (1, 0, 0, 0, "email:5:25")
    assert last.base_sha256 == hashlib.sha256(b"email:5:25").hexdigest()
    assert all(r.spans == "" and r.base_sha256 == empty for i, r in private.items() if i != last.doc_id)


def test_pipeline_stages(spark, folder, texts):
    """Every stage keeps the documents' columns and does what it is there for."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality", "near copies", "repeated passages", "decontamination", "pieces"]
    left = {name: stage(spark, docs, folder) for name, stage in stages.items()}
    assert all(df.columns == docs.columns for name, df in left.items() if name != "pieces")
    kept = {name: {r.doc_id: r.text for r in df.collect()} for name, df in left.items()}
    assert max(i for i, t in texts.items() if t == LONG) in kept["quality"]
    assert 60 not in kept["near copies"] and 0 in kept["near copies"]  # 60 is a copy of 0.
    assert set(kept["repeated passages"]) == set(texts) and len(kept["repeated passages"][60] or "") <= len(texts[0])
    assert set(kept["decontamination"]) == {r.doc_id for r in jobs.contamination(spark, folder).collect() if not r.contaminated}
    assert all(r.decoded_text == (r.text or "") for r in left["pieces"].collect())


def test_pipeline_reads_what_each_stage_has_written(spark, folder, tmp_path):
    got = corpus_pipeline.run(spark, folder, f"{tmp_path}/work")
    written = {name: spark.read.parquet(f"{tmp_path}/work/{name}.parquet").count() for name in ("quality", "near_copies", "repeated_passages", "decontamination")}
    assert [*written.values()] == sorted(written.values(), reverse=True) and got.count() == written["decontamination"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert sorted(map(tuple, got.select("doc_id", "decoded_text").collect())) == sorted(map(tuple, docs.select("doc_id", "decoded_text").collect()))
