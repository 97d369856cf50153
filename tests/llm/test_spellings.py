"""Spelling variants compared with a plain version."""

import random

import pytest

from tests.llm import plain
from wardflow.llm import spellings

COLUMNS = ["form", "root", "n", "n_near", "form_n"]


def _found(docs, **options):
    rows = spellings.group_spellings(docs, **options).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: tuple(r[c] for c in COLUMNS) for r in rows}


def test_made_up_words_with_many_near_ones(spark):
    # Few letters and all lengths, so that nearly every word has neighbours, ties and chains of forms.
    draw = random.Random(11)
    words = ["".join(draw.choice("aabÀàz") for _ in range(draw.randint(1, 8))) for _ in range(1500)]
    texts = [" ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(5)
    want = plain.spellings(plain.words(texts))
    assert any(form and root != form for form, root, *_ in want.values())
    assert _found(docs) == want
    assert _found(docs, least_length=1, least_count=1, ratio=3) == plain.spellings(plain.words(texts), 1, 1, 3)


def test_documents_of_the_small_dataset(spark, small, texts):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert _found(docs) == plain.spellings(plain.words(texts.values()))


def test_a_large_vocabulary_is_probed_in_passes(spark, texts, monkeypatch):
    some = list(texts.values())[:150]
    monkeypatch.setattr(spellings, "BLOCKS_AT_ONCE", 700)
    docs = spark.createDataFrame([(t,) for t in some], "text string")
    assert _found(docs) == plain.spellings(plain.words(some))


def test_odd_rows(odd_docs, no_docs):
    rows = [r.text for r in odd_docs.select("text").collect()]
    counts = plain.words(rows)
    # Too long for the plain version, and near no other word.
    longest = max(counts, key=len)
    want = {longest: (None, longest, counts.pop(longest), 0, None)}
    assert _found(odd_docs, least_count=1) == plain.spellings(counts, least_count=1) | want
    assert _found(no_docs) == {}


@pytest.mark.parametrize("length", [1, 5, 300])
def test_filters_know_every_word(length):
    draw = random.Random(length)
    words = sorted({"".join(draw.choice("abcdefÿ") for _ in range(length)) for _ in range(50)})
    (size, _, codes), = spellings.by_length(words)
    layout = spellings.Filters({size: (len(words), "abcdefÿ".encode("latin-1"))})
    assert size == length and len(words) / 2 <= layout.blocks <= max(len(words), 2)
    assert codes.tobytes() == "".join(words).encode("latin-1")
