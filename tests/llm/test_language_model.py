import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest

from streamlens.llm.language_model import score
from streamlens.session import shared_root

SCHEMA = "doc_id long, text string, learn boolean, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_base_and_held_out_gain(spark):
    rng = random.Random(1)
    follow = {w: [f"w{rng.randrange(300)}" for _ in range(3)] for w in [f"w{i}" for i in range(300)]}
    rows = []
    for i in range(400):
        word, text = "w0", []
        for _ in range(rng.randint(0, 120)):
            word = rng.choice(follow[word])
            text += [word, "The"] if rng.random() < 0.5 else [word]
        rows.append((i, " ".join(text), i % 7 != 2, "clash"))
    rows += [(1000, None, True, None), (1001, "", None, None), (1002, "unseen \x0b words\n", False, None), (5, rows[5][1], True, None), (1003, "long text " * 100_000, False, None)]
    found = score(spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")).collect()
    learned = Counter(t for _, text, learn, _ in rows if learn for t in tokens(text))
    total, size = sum(learned.values()), len(learned)
    assert len(found) == len(rows)
    for r in found:
        own = tokens(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in learned for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((learned[t] + 1) / (total + size + 1)) for t in own))
        assert r.score < 0
    held_out = [r for r in found if r.doc_id < 1000 and r.learn is False]
    # Each word has three followers here, which single word counts cannot tell.
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)
    assert [r.score for r in found if r.doc_id == 5][0] == pytest.approx([r.score for r in found if r.doc_id == 5][1])


def test_nothing_to_learn_from_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a b", False, "")], SCHEMA)
    row, = score(df).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0) and row.score <= 0
    assert score(df.limit(0)).count() == 0


def test_seen_pairs_are_likelier(spark):
    rows = [(0, "a b a b a b a c b a b", True, "")] * 3 + [(1, "a b", False, ""), (2, "b b", False, ""), (3, "a new", False, "")]
    found = {r.doc_id: r.score for r in score(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] > max(found[2], found[3])


def test_every_previous_word_is_a_context_of_its_own(spark):
    """Each word has one follower; with far more words than any small table has places, that stays clear."""
    rows = [(i, " ".join(f"{c}{i * 500 + k}" for k in range(500) for c in "ab"), True, "") for i in range(300)]
    rows += [(1000 + i, f"a{i * 70} b{i * 70}", False, "") for i in range(2000)] + [(5000 + i, f"a{i * 70} b{i * 70 + 1}", False, "") for i in range(2000)]
    found = {r.doc_id: r.score for r in score(spark.createDataFrame(rows, SCHEMA)).collect()}
    gains = [found[1000 + i] - found[5000 + i] for i in range(2000)]
    assert max(gains) - min(gains) < 0.5 and min(gains) > 3


def test_scores_stay_with_their_texts_when_later_scans_split_the_files_differently(spark, tmp_path):
    rows = [(i, "word " * i, True, "") for i in range(60)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/texts")
    scored = score(spark.read.parquet(f"{tmp_path}/texts"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        assert sorted((r.doc_id, r.n_tokens) for r in scored.collect()) == [(i, i + 1) for i in range(60)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tables_take_few_bytes_for_each_token(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{int(20_000 ** rng.random())}" for _ in range(500)), True, "") for i in range(600)]
    root = Path(shared_root(spark).removeprefix("file:"))
    before = set(root.glob("language-model-*"))
    score(spark.createDataFrame(rows, SCHEMA))
    folder, = set(root.glob("language-model-*")) - before
    # The first table has the texts themselves.
    stored = sum(f.stat().st_size for f in folder.glob("[1-9]*/*.parquet"))
    assert stored < 5.3 * 600 * 501
