"""Byte-pair encoding against the library, and token links against a count over all pairs."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trailcover.llm import byte_pairs, token_links

TEXTS = [None, "", " ", "Hello, world!  Twice.\n\n\tx", "a<|endoftext|> b<|endoftext|>", "aaaaaaaaaaa " * 3, "naïve Ünïcode 🙂🙂 ▁ x",
         "1234567 it's we'll DON'T", "\u0000\u001c\u0085  ", "Hello, world!  Twice.\n\n\tx", "\U000187f8a\U0001e6c01 \U0003d000", "<s> <0x41> </s>"]


@pytest.fixture(scope="module")
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def made_up_texts(n: int) -> list:
    draw = random.Random(5)
    signs = [*"aeioutnsr dlmcpe  \n.,'", "é", "ß", "中", "🙂", "1", "_"]
    return TEXTS + ["".join(draw.choices(signs, k=draw.randrange(1, 200))) for _ in range(n)]


def test_encoding_equals_the_library(spark, folder):
    from tokenizers import Tokenizer

    path = os.path.join(folder, "byte_bpe_50k.json")
    texts = [*made_up_texts(200), "word " * 300_000, "ab" * 100_000]
    table = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    found = byte_pairs.decode_pairs(byte_pairs.encode_pairs(table, path), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for row, text in zip(found, texts, strict=True):
        assert row.token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")
    plain = byte_pairs.encode_pairs(table.where("doc_id = 4"), path, added=False).first()
    library.encode_special_tokens = True
    assert plain.token_ids == library.encode(TEXTS[4], add_special_tokens=False).ids
    assert byte_pairs.encode_pairs(table.limit(0), path).count() == 0


def test_decoding_odd_ids(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    table = spark.createDataFrame([(1, None), (2, []), (3, [-1, 64, None, 10**6, 65]), (4, [162, 64])], "i int, token_ids array<int>")
    found = [r.decoded for r in byte_pairs.decode_pairs(table, path).orderBy("i").collect()]
    assert found == [None, "", "ab", "�a"]


def test_merges_out_of_order_are_refused():
    with pytest.raises(ValueError, match="before a part"):
        ids = {c: i for i, c in enumerate(byte_pairs.byte_characters())} | {"ab": 256, "abc": 257}
        byte_pairs.build_vocabulary(ids, [["ab", "c"], ["a", "b"]], {})


def test_links_equal_a_count_over_all_pairs(spark, folder, monkeypatch):
    import sentencepiece
    from tokenizers import Tokenizer

    pair_path, piece_path = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    first, second = Tokenizer.from_file(pair_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    first.encode_special_tokens = True
    byte_of = byte_pairs.byte_characters()
    texts = [*made_up_texts(300), "the end of the day " * 4000]

    def spans(pieces):
        at, out = 0, []
        for token, text in pieces:
            out.append((token, at, at + len(text)))
            at += len(text)
        return out

    want, pairs = {}, {}
    for doc, text in enumerate(texts):
        a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:-1], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            want[doc], pairs[doc] = (0, 0, 0, 0, ""), Counter()
            continue
        a, b = spans(a), spans(b)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        inside = lambda side, lo, hi: ",".join(str(i) for i, s, e in side if lo <= s and e <= hi)
        groups = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts)) if len(text) < 1000 else None
        links, k = Counter(), 0
        for i, s, e in a:
            while b[k][2] <= s:
                k += 1
            for j, s2, _ in b[k:]:
                if s2 >= e:
                    break
                links[i, j] += 1
        want[doc], pairs[doc] = (len(a), len(b), len(cuts), links.total(), groups), links
    count = Counter(p for links in pairs.values() for p in links)
    top = {}
    for (i, _), n in count.items():
        top[i] = max(top.get(i, 0), n)

    monkeypatch.setattr(token_links, "BLOCK_LINKS", 3000)
    table = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, slot int, groups string")
    aligned = token_links.align_tokens(table.repartition(3), pair_path, piece_path)
    found = token_links.count_links(aligned).collect()
    assert len(found) == len(texts)
    for r in found:
        groups = want[r.doc_id][4]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == want[r.doc_id][:4] and r.slot == r.doc_id
        assert groups is None or r.groups == groups
        links = pairs[r.doc_id]
        assert r.count_sum == sum(n * count[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if count[p] == top[p[0]])
    postings = aligned.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("documents").alias("n"), F.sum("links").alias("m"))
    assert {(r.a, r.b): (r.n, r.m) for r in postings.collect()} == {p: (n, sum(x[p] for x in pairs.values())) for p, n in count.items()}
    assert token_links.count_links(token_links.align_tokens(table.limit(0), pair_path, piece_path)).count() == 0
