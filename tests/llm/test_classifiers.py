from streamlens.llm import language_id, quality

LANGUAGES = {"en": "the cat sat on the mat and then the dog came home ", "de": "der Hund und die Katze sitzen auf dem Teppich ",
             "fr": "le chat est sur le tapis et les chiens dorment "}
CLEAN = ["plain words about a quiet river and its old stone bridge", "an ordinary note on how the garden grows in spring"]
POOR = ["BUY!! NOW!! CHEAP!! OFFER!! CLICK!!", "spam spam spam spam spam spam spam spam"]


def test_language_of_held_out_and_odd_texts(spark):
    rows = [(text * n, lang, "clash") for lang, text in LANGUAGES.items() for n in (1, 2, 5)] + [(None, "en", ""), ("the cat", None, "")]
    docs = spark.createDataFrame(rows, "text string, lang string, score string")
    filters = language_id.fit(docs)
    assert filters.languages == ["de", "en", "fr"]
    texts = [("The dog sat on the mat then", "en"), ("die Katze und der Hund", "de"), ("les chiens et le chat", "fr"), (None, "und"),
             ("", "und"), ("12 34 !?", "und"), ("ab", "de"), (LANGUAGES["fr"] * 50_000, "fr")]
    found = language_id.predict(spark.createDataFrame(texts, "text string, expected string"), filters).collect()
    assert [r.lang_pred for r in found] == [r.expected for r in found]
    assert all(0 <= r.score <= 1 for r in found)
    assert [r.score for r in found if r.lang_pred == "und"] == [0, 0, 0]
    assert language_id.predict(docs, filters).columns == ["text", "lang", "lang_pred", "score"]
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}
    assert language_id.predict(docs.limit(0), filters).count() == 0


def test_more_languages_than_bits_of_a_row(spark):
    rows = [(f"{chr(0x4E00 + 40 * i)}{chr(0x4E01 + 40 * i)} " * 9, f"l{i:03}") for i in range(70)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language_id.predict(docs, language_id.fit(docs)).collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]


def test_quality_of_unseen_texts(spark):
    rows = [(f"{text} {i}", label) for label, texts in ((1, CLEAN), (0, POOR)) for text in texts for i in range(10)] + [("x", None)]
    model = quality.fit(spark.createDataFrame(rows, "text string, label int"))
    texts = [("a note about the old garden bridge", 1), ("CHEAP!! CLICK!! BUY!!", 0), ("egg egg egg egg egg egg egg egg egg egg", 0)]
    docs = spark.createDataFrame(texts + [(None, None), ("", None), (CLEAN[0] * 50_000, 1)], "text string, score int")
    found = quality.predict(docs.withColumnRenamed("score", "expected"), model).collect()
    assert all(r.predicted == r.expected for r in found if r.expected is not None)
    assert found[3].score == found[4].score and 0 <= found[3].score <= 1
    assert quality.predict(docs, model).columns == ["text", "score", "predicted"]
    untrained = quality.fit(docs.select("text", docs.score.alias("label")).limit(0))
    assert {r.score for r in quality.predict(docs, untrained).collect()} == {0.5}
