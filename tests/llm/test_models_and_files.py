"""Trained operators by gradients and held-out texts; archives and search by exact results."""

import base64
import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trailcover.llm import html_text, language_id, topk_search, toxicity, warc
from trailcover.llm.words import ALPHANUMERIC, read_words


def test_network_gradients():
    words = read_words(pa.array(["aa bb cc dd", "bb ee"]), ALPHANUMERIC)
    net = toxicity.new_network(np.unique(words.hash)[:3])
    net = {k: v if k == "known" else v.astype(np.float64) for k, v in net.items()}
    table = toxicity.WordTable(words, net["known"])
    steps = (*toxicity._window_words(table, np.array([0, 4]), np.array([4, 2])), np.array([1.0, 0.0]), np.array([1.0, 2.0]))
    _, grads = toxicity.network_gradients(net, table, *steps)
    for name, grad in grads.items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        ends = []
        for move in (1e-4, -2e-4):
            net[name][at] += move
            ends.append(toxicity.network_gradients(net, table, *steps)[0])
        net[name][at] += 1e-4
        assert grad[at] == pytest.approx((ends[0] - ends[1]) / 2e-4, rel=2e-2), name


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts; "vile" stands for an abusive word.
    draw = np.random.default_rng(2)
    vocabulary = [f"{a}{b}" for a in "bcdfgh" for b in ("ala", "ene", "iri", "oto")]
    label = np.arange(240) % 2
    texts = []
    for toxic in label:
        words = list(draw.choice(vocabulary, int(draw.integers(5, 120))))
        texts.append(" ".join([*words[:3], "vile", *words[3:]] if toxic else words))
    net = toxicity.fit_network(pa.array(texts[:160]), label[:160].astype(np.float32), steps=120)
    rows = [(i, t) for i, t in enumerate([*texts[160:], None, "", " . "])]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), net).orderBy("doc_id").collect()
    right = [(r.toxicity >= 0.7) == bool(y) for r, y in zip(scored, label[160:])]
    assert np.mean(right) > 0.95 and [r.toxicity for r in scored[-3:]] == [0, 0, 0]


def test_toxicity_learns_from_a_table(spark):
    # Made-up texts; "vile" stands for an abusive word.
    rows = [(i, f"word{i % 7} other{i % 5} thing " + ("vile" if i % 3 == 0 else "fine")) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 300, 2)] + [(1, None)], "doc_id long, toxic int")
    documents = spark.createDataFrame([*rows, (None, "vile"), (400, None)], "doc_id long, text string")
    net = toxicity.learn_toxicity(documents, labels)
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(documents, net).collect()}
    assert all((scored[i] >= 0.7) == (i % 3 == 0) for i in range(1, 300, 2))
    assert scored[400] == 0 and scored[None] >= 0.7


def test_languages(spark):
    samples = {"en": "the cat and the dog were out with that other one when it was dark",
               "de": "der hund und die katze waren nicht im haus als es schon dunkel wurde",
               "fr": "le chat et le chien sont dans la maison avec les autres quand il pleut",
               "es": "el gato y el perro estaban en la casa con los otros cuando llegaba la noche"}
    draw = np.random.default_rng(1)
    text = lambda lang: " ".join(draw.choice(samples[lang].split(), 12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(samples) * 40)]
    model = language_id.learn_languages(spark.createDataFrame([*rows, (999, None, "en")], "doc_id long, text string, lang string"))
    new = [(i, text(lang), lang) for i, lang in enumerate(list(samples) * 10)] + [(90, None, "und"), (91, " 12 !", "und"), (92, "", "und")]
    found = language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(r.lang_pred == "und" and r.score == 0 for r in found if r.doc_id >= 90)


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>if (a < b) x = '<p>no</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
            "<div class=ad>Buy this now, it is cheap.</div><article><h1>A &amp; B</h1><p>First  line<br>second &eacute;.<p>Next <b>bold</b> word.</article>"
            "<div class='comments'><p>I do not agree with this.</p></div><footer>Made by us in a small town.</footer>")
    rows = [(1, page), (2, None), (3, ""), (4, "<p>unclosed <b>text"), (5, "<!-- only -->")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert found[1] == "A & B First line second é. Next bold word."
    assert (found[2], found[3], found[5]) == ("", "", "")


@pytest.mark.parametrize("least", [0, 4])
def test_archives(spark, tmp_path, least):
    pages = [(1, "http://a/", "same text"), (2, "http://b/\r\nX: y", "same text"), (3, None, None), (4, "u", ""), (5, "é", "é\r\n\r\nWARC/1.1\r\n"), (6, "u", "same text")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r for r in warc.store_and_read(table, str(tmp_path / "archives"), least).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6}
    for i, _, html in pages:
        payload = (html or "").encode()
        last = max(j for j, _, h in pages if (h or "") == (html or ""))
        refers = last if last != i and len(payload) >= least else None
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (found[i].record_type, found[i].refers_to) == ("response" if refers is None else "revisit", refers)
        assert refers is not None or bytes(found[i].payload) == payload
    assert warc.store_and_read(table.limit(0), str(tmp_path / "none")).count() == 0


def test_archives_of_repeated_and_missing_ids(spark, tmp_path):
    pages = [(1, "u", "same"), (1, "u", "same"), (1, "u", "other"), (5, "u", "same"), (5, "u", "same"), (None, "u", "same"), (None, "u", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.store_and_read(table, str(tmp_path / "archives")).collect()
    assert sorted(((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes) for r in found)) == [
        (0, "response", 0, 0), (0, "response", 0, 4), (1, "response", 0, 5), (1, "revisit", 5, 4), (1, "revisit", 5, 4),
        (5, "response", 0, 4), (5, "response", 0, 4)]


def test_exact_search(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_ROWS", 40)
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.round(draw.normal(0, 1, 5), 1) * (draw.random(5) < 0.7)]) for i in range(150)]
    odd = [(200, None), (300, []), (400, [1.0, None]), (500, [math.nan] * 5), (600, [math.inf, 0.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    weights = {i: [math.floor(1024 * x) for x in v] for i, v in rows}
    want = set()
    for q in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(weights[q], w)), i) for i, w in weights.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in topk_search.exact_top_k(vectors, F.col("vec_id") % 50 == 0).collect()} == want
    assert topk_search.exact_top_k(vectors.where("vec_id = 0"), F.col("vec_id") % 50 == 0).count() == 0
