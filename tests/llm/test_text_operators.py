"""Operators on documents and pages against plain Python versions, with odd rows.

All texts, pages and credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm import bpe, hidden_markov, kneser_ney, language, mixing, secrets, shingle_join
from salescope.llm.visible_text import extract_text, render

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, entry string, node string, gram string"


def documents(spark, texts, source="a"):
    """A documents table with columns whose names the operators use inside."""
    rows = [(i, t, "en", source, len(t or ""), "x", "y", "z") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int, vocabulary: str = "abcdefgh") -> list[str]:
    random_ = random.Random(seed)
    return ["".join(random_.choices(vocabulary, k=random_.randint(2, 6))) for _ in range(words)]


def test_tokens_and_decoded_text_equal_the_tokenizer_librarys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b\n\n c\t", "it's <|endoftext|> x", "aaaaaaaa", "é 日本 🎉\x85\x1c", "\r\n x", "the cat " * 9000, "the cat"]
    rows = bpe.round_trip_digests(documents(spark, enumerate([*texts, "the cat"])), path).orderBy("doc_id").collect()
    reference = Tokenizer.from_file(path)
    for row, text in zip(rows, [*texts, "the cat"], strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_decoding_replaces_broken_characters_and_passes_over_unknown_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    whole = reference.encode("日本 ok", add_special_tokens=False).ids
    half = reference.encode("é", add_special_tokens=False).ids[:1] if len(reference.encode("é", add_special_tokens=False).ids) > 1 else reference.encode("日", add_special_tokens=False).ids[:1]
    lists = [whole, [], None, [-5, *whole, 10**6], half]
    rows = bpe.decode(spark.createDataFrame(list(enumerate(lists)), "doc_id long, tokens array<int>"), path).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == ["日本 ok", "", "", "日本 ok", reference.decode(half, skip_special_tokens=False)]


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[i:] for i in range(width))))


def classes(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    sets, parent = {i: shingles(t, width) for i, t in texts.items()}, {i: i for i in texts}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                parent[high] = low
    return {i: top(i) for i in texts}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_documents_match_comparing_every_pair(spark, width, percent):
    texts = {}
    for group in range(60):
        base = prose(group, random.Random(group).choice([1, 3, 7, 9, 12, 14, 20, 40, 120, 700]))
        for copy in range(6):
            changed, chance = list(base), random.Random(copy * 100 + group)
            for _ in range(chance.choice([0, 1, 1, 2, max(1, len(base) // 40)])):
                changed[chance.randrange(len(changed))] = "new%d" % chance.randrange(99)
            texts[len(texts)] = " ".join(changed)
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: texts[0].upper(), 1004: "É É É É É"}
    found = shingle_join.similar_documents(documents(spark, texts.items()), width, percent / 100).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == classes(texts, width, percent)
    assert all(r["n_shingles"] == len(shingles(texts[r["doc_id"]], width)) for r in found)


def test_similar_documents_keep_repeated_rows_and_rows_without_id(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (3, "a b c d e f"), (None, "a b c d e f")]
    found = shingle_join.similar_documents(documents(spark, rows)).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found if r["doc_id"]) == [(3, 3), (5, 3), (5, 3)]
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]


def test_every_text_has_a_probability_and_the_base_score_is_the_word_frequencies(spark):
    texts = {i: " ".join(prose(i % 7, 30) + prose(i, 5)) for i in range(200)} | {900: None, 901: "", 902: "never seen"}
    rows = hidden_markov.score_documents(documents(spark, texts.items())).collect()
    counts = Counter()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    for i, found in tokens.items():
        if zlib.crc32(str(i).encode()) % 10:
            counts.update(found)
    total, size = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in own))
        assert r["score"] < 0
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 900]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_forward_recursion_sums_over_all_state_paths():
    import itertools

    import numpy as np

    model = hidden_markov.first_model(5, states=3)
    text = np.array([1, 4, 0, 2], dtype=np.int16)
    total = 0.0
    for path in itertools.product(range(3), repeat=4):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for t in range(1, 4):
            p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
        total += p
    assert hidden_markov.forward(model, text[:, None], np.array([4]))[0][0] == pytest.approx(math.log10(total))


def test_quality_keeps_usual_texts_and_rejects_noise(spark):
    good = {i: " ".join(prose(i, 60)) for i in range(200)}
    noise = {300 + i: " ".join(prose(i, 60, "#$%&*QXZ")) for i in range(20)}
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)] + [(300, 0, 0), (None, 1, None)], "doc_id long, quality int, toxic int")
    rows = kneser_ney.judge_quality(documents(spark, [*good.items(), *noise.items(), (900, None), (901, "")]), labels).collect()
    kept = {r["doc_id"]: r["kept"] for r in rows}
    assert sum(kept[i] for i in range(150, 200)) >= 45
    assert not any(kept[i] for i in [*noise, 900, 901])


def test_quality_rejects_repeated_ordinary_words_and_sees_words_of_unspaced_scripts(spark):
    common, han = prose(1, 50), "的一是在不了有和人这中大为上个国我以要他"
    good = {i: " ".join(random.Random(i).choices(common, k=80)) for i in range(200)}
    good |= {i: "".join(random.Random(i).choices(han, k=80)) for i in range(200, 400)}
    bad = {400 + i: " ".join([common[i]] * 80) for i in range(20)} | {420 + i: "".join(chr(0x8000 + 97 * i + k) for k in range(80)) for i in range(20)}
    labels = spark.createDataFrame([(i, 1, 0) for i in good if i % 4], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in kneser_ney.judge_quality(documents(spark, [*good.items(), *bad.items()]), labels).collect()}
    assert sum(kept[i] for i in good) >= 380
    assert not any(kept[i] for i in bad)


def test_quality_is_the_same_however_many_parts_the_work_is_done_in(spark, monkeypatch):
    texts = {i: " ".join(prose(i % 50, 40) + prose(i, 5)) for i in range(120)} | {900: None, 901: ""}
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int")
    whole = sorted(kneser_ney.judge_quality(documents(spark, texts.items()), labels).collect())
    for name, value in {"PART_CHARACTERS": 1, "MOST_PARTS": 2, "PART_PAIRS": 1, "MOST_SCORED_PARTS": 3}.items():
        monkeypatch.setattr(kneser_ney, name, value)
    assert sorted(kneser_ney.judge_quality(documents(spark, texts.items()), labels).collect()) == whole
    assert len(whole) == len(texts)


def test_language_follows_the_text_and_rejects_empty_ones(spark):
    texts = [(i, " ".join(prose(i, 40, "abcd" if i % 2 else "wxyz")), "en" if i % 2 else "fr", f"h{i % 3}") for i in range(100)]
    texts += [(500, " ".join(prose(1, 40, "wxyz")), None, None), (501, None, "en", "h0"), (502, "", "en", None)]
    rows = language.document_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    found = {r["doc_id"]: r["language"] for r in rows}
    assert all(found[i] == ("en" if i % 2 else "fr") for i in range(100))
    assert (found[500], found[501], found[502]) == ("fr", None, None)


def test_languages_are_known_however_rare(spark):
    texts = [(i, " ".join(prose(i, 30)), "en", "h") for i in range(4000)]
    texts += [(10000 + i, " ".join(prose(i, 60, "aeiouæøå")), "da" if i < 20 else None, "h") for i in range(25)]
    rows = language.document_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert all(r["language"] == ("en", "da")[r["doc_id"] // 10000] for r in rows)


def test_a_language_with_too_little_text_to_learn_is_kept_as_declared(spark):
    texts = [(i, " ".join(prose(i, 30)), "en", "h") for i in range(200)] + [(900, "god dag", "DA", "h"), (901, "", "da", "h"), (902, None, "da", "h")]
    for rows in (texts, texts[200:]):
        found = {r["doc_id"]: r for r in language.document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
        assert tuple(found[900]) == (900, "da", None, True)
        assert not found[901]["accepted"] and not found[902]["accepted"]


def test_languages_with_many_characters_are_told_apart(spark):
    scripts = {"en": "abcdefgh", "zh": "".join(map(chr, range(0x4E00, 0x4E80))), "ko": "".join(map(chr, range(0xAC00, 0xAC80)))}
    texts = []
    for k, (name, letters) in enumerate(scripts.items()):
        texts += [(1000 * k + i, " ".join(prose(i, 60, letters)), name if i % 5 else None, "h") for i in range(900 if name == "en" else 50)]
    rows = language.document_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert all(r["language"] == list(scripts)[r["doc_id"] // 1000] for r in rows)


def test_mixture_reaches_its_weights_and_repeats_itself(spark):
    docs = documents(spark, [(i, "x" * 50) for i in range(4000)], "a").union(documents(spark, [(i, "y" * 50) for i in range(4000, 5000)], "b"))
    first = mixing.mix_sources(docs, {"b": 0.5})
    shares = {r["source"]: r["count"] for r in first.groupBy("source").count().collect()}
    assert shares["a"] == pytest.approx(2500, rel=0.08)
    assert shares["b"] == pytest.approx(2500, rel=0.08)
    key = [F.col("doc_id"), F.col("copy")]
    assert first.select(*key).exceptAll(mixing.mix_sources(docs, {"b": 0.5}).select(*key)).count() == 0
    assert mixing.mix_sources(docs.limit(0), {"b": 0.5}).count() == 0


@pytest.mark.parametrize("mean", [0.0, 0.3, 4.0, 900.0])
def test_poisson_steps_have_the_right_mean(mean):
    first, steps = mixing.poisson_steps(mean)
    assert first + sum(1 - p for p in steps) == pytest.approx(mean, abs=1e-6)


def test_secrets_are_found_and_masked_but_numbers_and_digests_stay(spark):
    texts = []
    for i in range(60):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        texts += [(3 * i, f'so the token = "{key}" was set'), (3 * i + 1, f"in commit {key[::-1]} of that day"), (3 * i + 2, f"call {10**15 + i} now")]
    docs = documents(spark, [*texts, (900, None), (901, "")])
    verdicts = {r["doc_id"]: r["is_secret"] for r in secrets.find_secrets(docs).collect()}
    assert verdicts == {i: i % 3 == 0 for i in range(180)}
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert masked.count() == docs.count()
    assert masked.where("text like '%[secret]%'").count() == 60


def test_assigned_credentials_of_any_form_are_masked_and_prose_stays(spark):
    # All credentials here are made up for the test.
    values = ["hunter2024", "correcthorsebatterystaple", "QwErTyUiOpAsDfGhJkLz", "p@ss, w'rd!"]
    texts = [(i, f'so password = "{values[i % 4]}" was set') for i in range(80)]
    texts += [(100 + i, f"the secret: {w} it all, and do {w} more") for i, w in enumerate(["do", "keep", "tell", "read"] * 20)]
    texts += [(200, 'the "author": "Jane Doe" wrote')]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(documents(spark, texts)).collect()}
    assert all(masked[i] == 'so password = "[secret]" was set' for i in range(80))
    assert all(masked[i] == text for i, text in texts if i >= 100)


def test_the_forest_learns_from_given_labels_what_patterns_do_not_tell(spark):
    # Labels follow the word before and the form of the string; no setting is assigned.
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789", k=24)) + "7"
    rows = [(f"so we log in with {key()} now", 1.0) for _ in range(150)] + [(f"so we saw the picture {key()} now", 0.0) for _ in range(150)]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(rows)])
    labels = spark.createDataFrame([(i, label) for i, (_, label) in enumerate(rows)], "doc_id long, label double")
    found = secrets.candidates(docs).join(labels, "doc_id")
    judged = secrets.find_secrets(docs, examples=found.where("doc_id % 2 = 0").drop("doc_id")).where("doc_id % 2 = 1").join(labels, "doc_id").collect()
    right = sum(r["is_secret"] == (r["label"] == 1.0) for r in judged) / len(judged)
    assert len(judged) == 150 and right > 0.95
    assert secrets.labelled(found).count() == 0  # the patterns alone decide none of them


def test_masking_covers_rows_without_id_and_clashing_columns(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    rows = [(None if i % 4 == 0 else i, f'so token = "{k}" was' if i % 2 == 0 else f"in commit {k} of", "x", "y") for i, k in enumerate(keys)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, found string").withColumn("key", F.lit(1))
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == 40
    assert masked.where("text like '%[secret]%'").count() == 20


def test_copies_of_one_finding_do_not_fill_the_training_sample(spark, monkeypatch):
    monkeypatch.setattr(secrets, "TRAINING_ROWS", 40)
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(40)]
    texts = [f'so the token = "{k}" was set' if i % 2 else f"in commit {k} of that day" for i, k in enumerate(keys)]
    first = secrets.candidates(documents(spark, enumerate(texts))).orderBy(F.xxhash64("candidate", "before")).first()["doc_id"]
    texts += [texts[first]] * 100
    found = secrets.find_secrets(documents(spark, enumerate(texts))).collect()
    assert all(r["is_secret"] == ("token" in texts[r["doc_id"]]) for r in found)


def test_the_dictionary_counts_the_words_of_all_texts(spark):
    rare = [a + b + "word" for a in "abcde" for b in "abcde"]
    texts = [(i, f"{rare[i % 6000]} common" if i % 6000 < len(rare) else "common") for i in range(12_000)]
    assert secrets._dictionary(documents(spark, texts)) == ["common", *rare]


def test_the_forest_learns_from_all_different_findings(spark):
    # Made-up findings.
    findings = spark.range(24_000).selectExpr("'x' as path", "concat('made-up-', id) as candidate", "'token=' as before", "'' as after", "double(id % 2) as label")
    assert secrets._training_rows(findings).count() == 48_000


def test_page_layout(spark):
    page = """<title>no</title><h1>Top &amp; more</h1>a <b>b</b><br>c<p>one<p>two<ul><li>x<li>y<ol><li>z</ol></ul>
    <table><tr><th>Name<th>N<tr><td>Alpha<td>1</table><div hidden>no</div><i style="display: none">no</i><script>no</script>"""
    assert render(page).split("\n") == [
        "Top & more", "", "a b", "c", "", "one", "", "two", "", "- x", "- y", "  1. z", "", "Name   N", "Alpha  1",
    ]
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<div>" * 5000 + "deep")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(pages).collect()} == {1: "", 2: "", 3: "deep"}


def test_rows_outside_a_table_or_inside_a_form_are_shown():
    assert render("<table><form><tr><td>text<td>b</tr></form><tr><td>c<td>d</table>").split("\n") == ["text  b", "c     d"]
    assert render("<div>a<td>x</td></tr>b</div>c").split("\n") == ["a", "x", "b", "c"]
    assert render("<table><tr><form><td>x<td>y</form></table>").split() == ["x", "y"]


def test_an_open_head_ends_at_the_first_content_and_drawings_show_their_labels():
    assert render("<html><head><title>T</title><p>Hello") == "Hello"
    assert render("<head><meta charset=x>\n<style>p{}</style>Hello</head> you") == "Hello you"
    assert render("<p>if <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math> then") == "if x=1 then"
    assert render("<svg><title>no</title><desc>no</desc><path d='M0'/><text>in</text><text>out</text></svg>").split() == ["in", "out"]


def test_cells_line_up_beside_long_ones_and_ones_that_cover_several_columns_or_rows():
    long = "x" * 60
    assert render(f"<table><tr><td>{long}<td>b<tr><td>a<td>c</table>").split("\n") == [f"{long}  b", "a" + " " * 61 + "c"]
    page = "<table><tr><td rowspan=2>A<td>b<td>c<tr><td>d<td>e<tr><td colspan=2>wide one<td>f</table>"
    assert render(page).split("\n") == ["A  b      c", "   d      e", "wide one  f"]
    assert render("<table><tbody><tr><td rowspan=9>A<td>b</tbody><tr><td>c<td>d</table>").split("\n") == ["A  b", "c  d"]
    assert render(f"<table><tr><td>{long}<td>b<tr><td>a<td>c</table>", widest_cell=40).split("\n") == [f"{long}  b", "a  c"]


def test_preformatted_text_keeps_its_lines_at_any_depth():
    nested = "<b><i><u><s><em>"
    assert render(f"<pre>\nif a:\n{nested}    b\n    c</em></s></u></i></b></pre>") == "if a:\n    b\n    c"
    assert render("<pre><div>  a\n  b</div></pre>") == "  a\n  b"


def test_visible_elements_inside_unseen_ones_and_summaries_of_closed_details_show():
    assert render("<div style='visibility:hidden'>no<p style='visibility: visible'>yes</p>no</div>") == "yes"
    assert render("<div style='display:none'>no<p style='visibility: visible'>no</p></div>") == ""
    assert render("<details>no<summary>S <b>b</b></summary><p>no<summary>no</summary></details>after").split("\n") == ["S b", "after"]
    assert render("<details open><summary>S</summary>yes</details>").split("\n") == ["S", "yes"]


def test_numbered_lists_follow_their_start_and_values():
    assert render("<ol start=3><li>a<li>b<li value=9>c<li>d</ol>").split("\n") == ["3. a", "4. b", "9. c", "10. d"]
    assert render("<ol start=x><li>a<li value=''>b</ol>").split("\n") == ["1. a", "2. b"]


def test_empty_tables_give_no_rows(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (
        bpe.round_trip_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
        shingle_join.similar_documents(docs),
        hidden_markov.score_documents(docs),
        kneser_ney.judge_quality(docs, labels),
        language.document_languages(docs),
        secrets.find_secrets(docs),
        extract_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
