import hashlib
import random
from collections import Counter

import pytest

from streamlens.llm import repeated_passages
from streamlens.llm.repeated_passages import cut_repeats, distinct_passages


def plain_cut(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        removed = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                removed[i:i + length] = [True] * length
        spans = sum(now and not before for before, now in zip([False, *removed], removed))
        yield bytes(b for b, gone in zip(text, removed) if not gone), len(text), sum(removed), spans


def samples():
    """Made-up texts that share passages of lengths around the limit, in varied surroundings."""
    rng = random.Random(4)
    def prose(n, letters="abcdefgh é"):
        return "".join(rng.choice(letters) for _ in range(n))
    shared = [prose(n) for n in (150, 199, 200, 201, 215, 260, 330, 700, 1500)]
    texts = [None, "", "short", "a" * 199, "a" * 200, "a" * 201, "ab" * 400, "ab" * 100 + "x" + "ba" * 130]
    for i in range(60):
        parts = [prose(rng.randrange(250)) for _ in range(4)]
        for k in range(3):
            whole = rng.choice(shared)
            cut = rng.randrange(40) if rng.random() < 0.5 else 0
            parts.insert(2 * k + 1, whole[cut:len(whole) - rng.randrange(40) if rng.random() < 0.5 else None])
        texts.append("".join(parts))
    # Wholly equal texts, one that differs in a single letter, and a passage twice in one text.
    texts += [texts[20], texts[20], texts[21][:300] + "#" + texts[21][301:], shared[5] + "-" + shared[5], prose(900), prose(900)]
    return texts


@pytest.mark.parametrize("length", [80, 200, 333])
def test_equals_a_plain_search(spark, length):
    texts = samples()
    df = spark.createDataFrame([(i, t, "clash", i) for i, t in enumerate(texts)], "doc_id long, text string, kept string, bucket int")
    found = {r.doc_id: r for r in cut_repeats(df.repartition(3), length=length).collect()}
    assert len(found) == len(texts)
    for i, expected in enumerate(plain_cut(texts, length)):
        row = found[i]
        assert (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) == expected, i
        assert (row.text, row.bucket) == (texts[i], i)


def test_chunks_do_not_matter(monkeypatch):
    import pyarrow as pa
    texts = [t for t in samples() if t and len(t.encode()) >= 200]
    batch = pa.record_batch({"key": list(range(len(texts))), "text": texts})
    whole = [c.tolist() for c in next(repeated_passages.text_places(batch, 200))]
    monkeypatch.setattr(repeated_passages, "CHUNK", 333)
    assert [c.tolist() for c in next(repeated_passages.text_places(batch, 200))] == whole


def test_empty_table_and_query(spark, tmp_path):
    df = spark.createDataFrame([(1, "x" * 300), (2, "é" * 50), (3, None)], "doc_id long, text string")
    assert cut_repeats(df.limit(0)).count() == 0
    df.write.parquet(str(tmp_path / "documents.parquet"))
    empty = hashlib.sha256(b"").hexdigest()
    rows = {tuple(r) for r in distinct_passages(spark, str(tmp_path)).collect()}
    assert rows == {(1, 300, 300, 1, empty), (2, 100, 0, 0, hashlib.sha256(("é" * 50).encode()).hexdigest()), (3, 0, 0, 0, empty)}
