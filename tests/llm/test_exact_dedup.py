from collections import defaultdict

from pyspark.sql.types import LongType, StringType, StructField, StructType

from streamlens.llm.exact_dedup import WHITE_SPACE, label_copies

SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("kept", StringType()), StructField("row", StringType())])


def compared(text):
    return (text or "").translate({ord(c): None for c in WHITE_SPACE})


def test_copies_match_a_plain_grouping(spark):
    opening = "the same long opening " * 200
    texts = [None, "", " \t", "a", "a ", "b", "é" * 40, "é" * 40 + "\n", "é" * 39 + "è", opening, opening + "x", opening + " x",
             opening * 40 + "end", opening * 40 + "end", opening * 40 + "and", "x" * 32, "x" * 32, "x" * 33, "x y", "xy"]
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)] + [(3, "a", None, None), (3, "a", None, None), (None, "b", None, "r")]
    found = label_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[compared(text)].append((-len(text or ""), doc_id is None, doc_id or 0))
    assert len(found) == len(rows)
    kept = defaultdict(int)
    for row in found:
        group = groups[compared(row.text)]
        assert row.group_size == len(group)
        assert (row.keep_id or 0) == min(group)[2]
        kept[compared(row.text)] += row.kept
        if row.kept:
            assert row.doc_id == row.keep_id
    assert set(kept.values()) == {1}


def test_empty_table_and_text_left_out(spark):
    empty = label_copies(spark.createDataFrame([], SCHEMA), keep_text=False)
    assert empty.columns == ["doc_id", "row", "keep_id", "group_size", "kept"]
    assert empty.count() == 0
