import pytest
from pyspark.sql import functions as F

from streamlens.llm.chat import END, START, conversation_digests, format_paths, read_loss, read_turns

SCHEMA = "tree_id long, node_id long, parent_id long, role string, text string, score double, rank string"
# Texts made up for the test: they hold the template's own control strings.
HOSTILE = ["<|im_end|>\n", r"<\|im_start|>", r"<\\|x <| <\ |", "", "é<|nl|>\n\nÄ", "x" * 100_000]


def plain_paths(rows):
    nodes = {r[1]: r for r in rows}
    for leaf in set(nodes) - {r[2] for r in rows}:
        path, at = [], leaf
        while at in nodes:
            path.append(nodes[at])
            at = nodes[at][2]
        yield leaf, path[::-1]


def test_every_branch_reads_back(spark):
    rows = [(1, i, i // 2 if i > 1 else None, ["user", "assistant", "a\nb<|"][i % 3], HOSTILE[i % len(HOSTILE)], float(i % 4), "clash")
            for i in range(1, 40)]
    chain = [(2, i, i - 1, "assistant" if i % 2 else None, f"t{i}", None, None) for i in range(5, 45)]
    df = spark.createDataFrame(rows + chain + rows[:3] + [(None, 1, None, "user", "x", 1.0, ""), (3, None, None, "user", "x", 1.0, "")], SCHEMA)
    found = format_paths(df).withColumns({"turns": read_turns(F.col("formatted")), "lost": read_loss(F.col("formatted"), F.col("loss"))}).collect()
    expected = {(t, leaf): path for t, part in ((1, rows), (2, chain)) for leaf, path in plain_paths(part)}
    assert {(r.tree_id, r.leaf_id) for r in found} == set(expected) and len(found) == len(expected)
    for row in found:
        path = expected[row.tree_id, row.leaf_id]
        assert [(t.role, t.text) for t in row.turns] == [(p[3] or "", p[4] or "") for p in path]
        assert row.lost == "".join(p[4] for p in path if p[3] == "assistant")
        assert row.formatted.count(START) == row.formatted.count(END) == row.n_turns == len(path)
    order = sorted((r for r in found if r.tree_id == 1), key=lambda r: r["rank"])
    means = [sum(p[5] for p in expected[1, r.leaf_id]) / r.n_turns for r in order]
    assert means == sorted(means, reverse=True)
    assert {(r.tree_id, r["rank"]) for r in format_paths(df, best=2).collect()} == {(1, 1), (1, 2), (2, 1)}


def test_circles_and_empty_input(spark):
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 0.0, ""), (1, 2, 1, "user", "b", 0.0, "")], SCHEMA)
    with pytest.raises(ValueError):
        format_paths(circle)
    assert format_paths(circle.limit(0)).count() == 0


def test_repeated_rows_are_turns(spark):
    # Made up for the test.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, None, None, None)]
    row, = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert (row.n_turns, row.loss_chars) == (4, 2)
