import corpus_pipeline

WORDS = "the river runs past an old stone bridge and over quiet fields until it meets the sea near a small town".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, number string"


def text(start):
    return " ".join(f"{w}{start}" if i % 3 else w for i, w in enumerate(WORDS * 4))


def test_each_stage_acts_on_what_is_left(spark, tmp_path):
    near = text(9).replace("fields", "meadows", 1)
    rows = [(i, text(i), "en", "a", None, "s", "n") for i in range(12)]
    rows += [(20, None, "en", None, None, None, None), (21, "12 34", "en", "a", None, None, None), (22, text(3) + " ", None, "a", None, None, "x"),
             (23, near, "en", "b", None, None, None), (5, text(5), "en", "a", None, "s", "n"), (None, text(50), "en", "a", None, None, None)]
    rows += [(30 + i, "BUY!! NOW!! CHEAP!! " * (9 + i), "en", "spam", None, None, None) for i in range(8)]
    # In no language that the table marks.
    rows += [(50, "Жил-был старик со своею старухой у самого синего моря", None, "a", None, None, None), (51, "qGx9Zk" * 40, None, "a", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = [(i, 1, 0) for i in range(12)] + [(30 + i, 0, 0) for i in range(5)] + [(2, None, None)]
    folder = str(tmp_path)
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    left, docs = [], spark.read.parquet(f"{folder}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        found = spark.read.parquet(f"{folder}/{k}")
        if name != "packing":
            assert found.columns == docs.columns
        docs = found
        left.append(sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is None, x)))
    clean = [*range(12), None]
    assert left[0] == sorted([*range(12), 5, 22, 23, *range(30, 38)]) + [None]
    assert left[1] == sorted([*range(12), 5, 22, 23]) + [None]
    assert left[2] == sorted([*(i for i in range(12) if i != 3), 22, 23]) + [None]
    assert left[3] == left[4] == sorted([*(i for i in range(12) if i != 3), 22]) + [None] and len(left[3]) == len(clean)


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_near_copies_when_later_scans_split_the_files_differently(spark, tmp_path):
    rows = [(i, text(i), "en", "a", None, "s", "n") for i in range(40)]
    rows += [(100 + i, text(i).replace("fields", "meadows", 1), "en", "a", None, "s", "n") for i in range(0, 40, 3)]
    spark.createDataFrame(rows, SCHEMA).repartition(6).write.parquet(f"{tmp_path}/documents.parquet")
    left = corpus_pipeline.dissimilar_texts(spark, spark.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        assert sorted(r.doc_id for r in left.collect()) == list(range(40))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
