"""Fill-in-the-middle texts against a plain version over Python strings."""

import hashlib

from farelane.llm import infilling

TEXTS = [
    None, "", "a", "é", "日本語 テスト", "plain ascii text, twice " * 40, "😀a\U0010ffffb é " * 30, "half <P> sign", "<S", "<M>", "x" * 50_000 + "ß" * 3,
    "line\r\nnext\0<P", "ends in <",
]


def plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_by_code_points_and_can_be_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(len(TEXTS) * 12)] + [(None, "no id", "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    out = infilling.fill_in_middle(docs)
    found = out.select("*", infilling.original_text(out["output"], out["form"]).alias("restored")).collect()
    want = {i: plain_version(i, text) for i, text, _ in rows}
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert tuple(r)[1:-1] == want[r.doc_id]
        assert r.restored == (dict((i, t) for i, t, _ in rows)[r.doc_id] or "")
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_a_table(spark, tmp_path):
    spark.createDataFrame([(7, "añb<c"), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in infilling.infilling_digests(spark, str(tmp_path)).collect():
        text = {7: "añb<c", 8: None}[r.doc_id]
        n, form, prefix, middle, output = plain_version(r.doc_id, text)
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert tuple(r) == (r.doc_id, n, form, prefix, middle, *sha)
