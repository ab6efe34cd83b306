"""Secret spans against plain regular expressions; all credentials are made up for the test."""

import hashlib
import re

from visitflow.llm.credentials import redact, scan_documents, scan_secrets
from visitflow.sources.tables import read_table

PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def base(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(PATTERNS.items()) for m in p.finditer(text or "") if ok(m)]
    spans = sorted(spans)
    counts = [sum(s[3] == kind for s in spans) for kind in PATTERNS]
    return (*counts, hashlib.sha256(",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans).encode()).hexdigest())


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    got = scan_documents(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == base(texts[r.doc_id])


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")


def test_odd_texts(spark):
    texts = [
        None, "", "token: secret : abcdefghijklmnop", "é🙂 password='aaaaaaaaaaaaa' 🙂 0123456789abcdef0", "AKIAAKIA0000000000 AKIA123",
        "API_KEY = \"abc+/_.=-123456\"apikey:zzzzzzzzzzzz", "password=" * 3000, "deadbeefdeadbeef " * 3000, "paſſword=aaaaaaaaaaaaaa toKen=aaaaaaaaaaaaaa",
    ]
    got = {r.doc_id: r for r in scan_secrets(frame(spark, texts + texts)).collect()}
    for i, text in enumerate(texts + texts):
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == base(text), text
    assert scan_secrets(frame(spark, texts).limit(0)).count() == 0


def test_weak_parts_need_each_other(spark):
    far = " word" * 60
    texts = [
        "user=alice" + far + "password=hunter2",
        "user=alice password=hunter2 at db.example.com",
        "see 10.0.0.7 or mail bob@example.com",
        "10.0.0.7:22 token=abc",
        "bob@example.com AKIA00000000000000 " + "0123456789abcdef",
    ]
    spans = {r.doc_id: r.spans for r in scan_secrets(frame(spark, texts)).collect()}
    assert spans == {
        0: "",
        1: "identity:0:10,secret:11:27",
        2: "",
        3: "endpoint:0:11,secret:12:21",
        4: "identity:0:15,access:16:34,hex:35:51",
    }


def test_redaction_keeps_the_rest(spark):
    texts = [None, "", "plain", "é password=0123456789abcdef0 x", "AKIA00000000000000", "a user=u token=b c"]
    df = frame(spark, texts)
    df = df.union(df.where("doc_id = 3"))
    got = redact(df)
    assert got.columns == df.columns
    assert sorted((r.doc_id, r.text) for r in got.collect() if r.text is not None) == [
        (1, ""), (2, "plain"), (3, "é [REDACTED] x"), (3, "é [REDACTED] x"), (4, "[REDACTED]"), (5, "a [REDACTED] [REDACTED] c"),
    ]


def test_long_runs_end_soon(spark):
    """Letters without a space, and addresses with very many dots."""
    texts = ["acgt" * 50_000, "a@b" + ".c" * 30_000 + " password=abc", "a@b" + "." * 100_000, "1." * 50_000, "x-" * 50_000 + "://h"]
    spans = {r.doc_id: r.spans for r in scan_secrets(frame(spark, texts)).collect()}
    assert spans == {0: "", 1: "identity:0:60003,secret:60004:60016", 2: "", 3: "", 4: ""}
