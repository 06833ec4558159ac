"""Token counts against a freshly loaded tokenizer with its default settings."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelane.llm import token_counts

ODD_TEXTS = [
    None, "", " ", "\r\n", "a  b\n\n c\t d", "x \n \n y", "don't we'll 'S", "½ Ⅷ x̸ é́.", "a\x1cb \x1f c\x85d\xa0e", "日本語 テスト 😀😀",
    "<|endoftext|> hi<|endoftext|>", "<|endoftext|", "0" * 40, "word " * 3000, "a" * 5000, "é" * 3000, "Ünïcödé" * 300,
    "".join(np.random.default_rng(5).choice(list("etaoin"), 30_000)),
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizers(spark, path):
    rows = [(i, t, -1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", -1), (4, ODD_TEXTS[4], -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = token_counts.count_tokens(docs, path).collect()
    plain = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0


def test_all_characters_are_cut_as_the_tokenizer_cuts_them(path):
    texts = [f"a{c}1{c}{c} {c}. {c}" for c in map(chr, [*range(0x3100), *range(0xA000, 0xD800, 97), *range(0xE000, 0x20000, 61)])]
    with open(path, encoding="utf-8") as file:
        found = token_counts.TokenCounter(file.read()).count(texts)
    assert found == [len(e.ids) for e in Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)]


def test_long_words_merge_as_short_ones(path, monkeypatch):
    with open(path, encoding="utf-8") as file:
        merges = token_counts.PairMerges(file.read())
    rng = np.random.default_rng(3)
    words = [bytes(rng.choice(list(b"aaabtheing"), n).astype(np.uint8)) for n in rng.integers(1, 60, 300)]
    by_rounds = merges.count(words).tolist()
    monkeypatch.setattr(token_counts, "LONG_SYMBOLS", 0)
    assert merges.count(words).tolist() == by_rounds


def test_documents_over_the_limit(spark, tmp_path):
    rows = [(1, "a b " * 511), (2, "a b " * 600), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in token_counts.document_token_counts(spark, str(tmp_path)).collect()}
    assert all(r.over_limit == (r.n_tokens > 1024) for r in found.values())
    assert tuple(found[3]) == (3, 0, 0, False) and found[2].over_limit and found[2].n_bytes == 2400
