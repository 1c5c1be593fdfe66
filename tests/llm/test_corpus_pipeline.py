"""The corpus pipeline, stage by stage and as a whole. All texts and credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", f"src{i % 4}", 1) for i in range(300)]
    rows += [(400 + i, prose(7) + " end" * i, "en", None, None) for i in range(1, 4)]  # near copies of document 7
    rows += [(500 + i, f'{prose(900 + i)} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" {prose(950 + i)}', None, "src0", 1) for i in range(20)]
    rows += [(600 + i, f"{prose(600 + i)} in commit {hashlib.sha1(str(-i).encode()).hexdigest()} {prose(650 + i)}", "en", "src1", 1) for i in range(20)]
    rows += [(700, None, "en", "src1", 0), (701, "", None, None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA)


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_language_stage_drops_only_documents_without_text(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == sorted(i for i in ids(docs) if i not in (700, 701))


def test_near_duplicate_stage_keeps_one_document_of_each_group(spark, docs):
    kept = ids(corpus_pipeline.keep_one_of_similar(spark, docs, ""))
    assert kept == sorted(set(ids(docs)) - {401, 402, 403})


def test_secret_stage_masks_credentials_and_keeps_every_document(spark, docs):
    masked = corpus_pipeline.mask_credentials(spark, docs, "")
    assert masked.columns == docs.columns and ids(masked) == ids(docs)
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all("[secret]" in texts[i] for i in range(500, 520))
    assert all(texts[i] == before[i] for i in before if not 500 <= i < 520)


def test_mixture_stage_repeats_whole_documents(spark, docs):
    mixed = corpus_pipeline.mix_to_target_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


def test_whole_pipeline_and_an_empty_table(spark, docs, scratch_dir):
    for name, table in (("some", docs), ("none", docs.limit(0))):
        folder = os.path.join(scratch_dir, name)
        table.write.parquet(f"{folder}/documents.parquet")
        out = corpus_pipeline.run(spark, folder)
        rows = out.collect()
        assert "tokens" in out.columns and "text" not in out.columns
        assert all(r["tokens"] for r in rows)
        assert bool(rows) == (name == "some")
        assert not {401, 402, 403, 700, 701} & {r["doc_id"] for r in rows}
