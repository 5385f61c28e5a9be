import os
import random
import sys
from unicodedata import ucd_3_2_0

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from streamlens.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
TEXTS = ["Hello  WORLD it's 123 ünï\tÉcole!!", "<|endoftext|> a<|startoftext|>b <|endof text|>", "", None, "İstanbul ß ΣΑΣ é ́x y", " \n ",
         "日本語 🙂‍↔️", "a\x00b \x1c\x1dc\x1f \x85d\xa0e f ͅ", "don'T I'LL", "’s ²x ½ Ⅷ", "antidisestablishmentarianism " * 3, "ab" * 30_000, "$$$### %%%", "'s't 'll'"]


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(PATH)


def test_encodes_and_decodes_as_the_tokenizers_library(spark, reference):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = bpe.encode(docs, PATH, decoded=True).collect()
    for row in rows:
        expected = reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected, row.text
        assert row.decoded == reference.decode(expected, skip_special_tokens=False)
    assert len(rows) == len(TEXTS)
    assert bpe.encode(docs.limit(0), PATH).count() == 0


def test_every_long_assigned_character(reference):
    """Libraries follow different Unicode versions, so newer characters may be split differently."""
    with open(PATH, encoding="utf-8") as file:
        vocabulary = bpe.load(file.read())
    characters = [chr(c) for c in range(sys.maxunicode + 1) if ucd_3_2_0.category(chr(c)) not in ("Cn", "Cs")]
    texts = [f"a{c}B" for c in characters]
    differ = [text[1] for text, found in zip(texts, reference.encode_batch(texts, add_special_tokens=False), strict=True)
              if vocabulary.encode(text.encode()) != found.ids]
    assert differ == []


def test_equal_words_are_merged_once(reference, monkeypatch):
    with open(PATH, encoding="utf-8") as file:
        vocabulary = bpe.load(file.read())
    merged, merge = [], bpe.merge
    monkeypatch.setattr(bpe, "merge", lambda symbols, merges: merged.append(tuple(symbols)) or merge(symbols, merges))
    texts = ["Harbour harbour, (HARBOUR)", "harbour."]
    found = vocabulary.encode_all(pa.array(texts, pa.large_string())).to_pylist()
    assert found == [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert merged and len(merged) == len(set(merged))


def test_many_words_merged_together(spark, reference):
    # Made-up words of 1 to 90 letters, enough of each length to be merged together.
    chosen = random.Random(5)
    texts = [" ".join("".join(chosen.choices("aeinrst\u00e9\u4e2d", k=size)) for size in range(1, 91)) for _ in range(60)]
    texts[7] += "<|endoftext|>"
    rows = bpe.encode(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), PATH, decoded=True).collect()
    for row in rows:
        expected = reference.encode(row.text, add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == reference.decode(expected, skip_special_tokens=False)
    assert len(rows) == len(texts)


def test_every_long_assigned_character_among_many_texts(reference):
    with open(PATH, encoding="utf-8") as file:
        vocabulary = bpe.load(file.read())
    texts = [f"a{chr(c)}B" for c in range(sys.maxunicode + 1) if ucd_3_2_0.category(chr(c)) not in ("Cn", "Cs")]
    found = vocabulary.encode_all(pa.array(texts, pa.large_string())).to_pylist()
    assert found == [x.ids for x in reference.encode_batch(texts, add_special_tokens=False)]
    assert vocabulary.encode_all(pa.array(["", " "], pa.large_string())).to_pylist() == [[], []]
