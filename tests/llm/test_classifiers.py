"""Language, quality and toxicity, measured on documents that the models have not seen."""

import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.conftest import ODD_ROWS
from wardflow.llm import jobs, language, quality, toxicity


@pytest.fixture(scope="module")
def labels(data_root):
    folder = f"{data_root}/sf0.1"
    rows = duckdb.sql(f"select doc_id, quality, toxic from '{folder}/labels.parquet'").fetchall()
    return folder, {i: (q, t) for i, q, t in rows}


def test_languages_of_held_out_documents(spark, small):
    want = dict(duckdb.sql(f"select doc_id, lang from '{small}/documents.parquet'").fetchall())
    rows = jobs.document_languages(spark, small).collect()
    held_out = [r for r in rows if r.held_out]
    assert len(rows) == len(want) and 0.15 < len(held_out) / len(rows) < 0.35
    assert sum(r.lang_pred == want[r.doc_id] for r in held_out) >= 0.97 * len(held_out)
    assert not any(r.rejected for r in rows)


def test_quality_of_held_out_documents(spark, labels):
    folder, known = labels
    held_out = [r for r in jobs.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in known]
    assert sum(r.predicted == known[r.doc_id][0] for r in held_out) >= 0.98 * len(held_out)


def test_toxicity_of_held_out_documents(spark, labels):
    folder, known = labels
    held_out = [r for r in jobs.toxicity_scores(spark, folder).collect() if r.held_out and r.doc_id in known]
    toxic = [r for r in held_out if known[r.doc_id][1]]
    assert sum(r.predicted for r in toxic) >= 0.75 * len(toxic)
    assert sum(r.predicted for r in held_out if not known[r.doc_id][1]) <= 0.01 * len(held_out)


def test_language_of_odd_rows(odd_docs, no_docs):
    model = language.fit(odd_docs)
    rows = language.identify(odd_docs, model).collect()
    assert len(rows) == len(ODD_ROWS)
    unknown = {r.doc_id for r in rows if r.lang_pred == "und"}
    assert unknown == {2, 3, 4, 6, None} and all(r.rejected and r.score == 0 for r in rows if r.lang_pred == "und")
    assert language.keep_known(odd_docs, model).columns == odd_docs.columns
    nothing = language.fit(no_docs)
    assert {r.lang_pred for r in language.identify(odd_docs, nothing).collect()} == {"und"}
    assert language.identify(no_docs, model).count() == 0


def test_text_in_no_learned_language_is_rejected(spark, small):
    model = language.fit(spark.read.parquet(f"{small}/documents.parquet"))
    assert language.nearest(["Это предложение написано по-русски.", "これは日本語の文章です。"], model)[2].all()


# Sentences made up for the test, on subjects that the documents don't have.
PLAIN_SENTENCES = {
    "en": [
        "The file could not be opened because it does not exist.", "She walked to the market and bought three apples.",
        "Please switch off the lights before you leave the office tonight.", "Our train was late again, so we missed the first half.",
        "The old bridge was closed for repairs during the whole summer.",
    ],
    "de": [
        "Die Datei konnte nicht geöffnet werden, weil sie nicht existiert.", "Wir fahren morgen mit dem Zug nach Hamburg zu meiner Tante.",
        "Bitte schalten Sie das Licht aus, bevor Sie das Büro verlassen.", "Das Brot war schon kalt, als die Kinder endlich nach Hause kamen.",
        "Im Winter ist der Weg über den Berg oft wochenlang gesperrt.",
    ],
    "fr": [
        "Le fichier n'a pas pu être ouvert car il n'existe pas.", "Il fait beau aujourd'hui et nous allons à la plage.",
        "Veuillez éteindre la lumière avant de quitter le bureau ce soir.", "Ma sœur a acheté une petite maison près de la rivière.",
        "Le vieux pont est resté fermé pendant tout l'été.",
    ],
    "es": [
        "No se pudo abrir el archivo porque no existe en el disco.", "Mañana iremos a la playa con mis hermanos y sus amigos.",
        "Por favor, apague la luz antes de salir de la oficina.", "El tren llegó tarde y perdimos la primera parte del concierto.",
        "El puente viejo estuvo cerrado durante todo el verano.",
    ],
}

# A sentence made up for the test, in a language far from the learned ones, and a coded string.
OTHER_TEXTS = [
    "Tối qua chúng tôi đi xem kịch rồi đi bộ về nhà qua công viên cũ. Trời lạnh và mưa.",
    "QmFzZTY0IGlzIGEgZ3JvdXAgb2YgYmluYXJ5LXRvLXRleHQgZW5jb2Rpbmcgc2NoZW1lcw",
]


def test_plain_sentences_on_other_subjects_are_kept(spark, small):
    model = language.fit(spark.read.parquet(f"{small}/documents.parquet"))
    for lang, sentences in PLAIN_SENTENCES.items():
        found, _, rejected = language.nearest(sentences, model)
        assert not rejected.any() and found.count(lang) >= len(sentences) - 1


def test_short_texts_are_kept_in_learned_languages_only(spark, small, texts):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.fit(docs.where("doc_id % 4 != 2"))
    assert language.nearest(OTHER_TEXTS, model)[2].all()
    for length in (25, 50, 100, 200):
        cut = [t[:length] for i, t in texts.items() if i % 4 == 2 and len(t) >= length]
        assert language.nearest(cut, model)[2].mean() <= 0.01


@pytest.mark.parametrize("operator, label", [(quality, "quality"), (toxicity, "toxic")])
def test_scores_of_odd_rows(spark, odd_docs, no_docs, operator, label):
    from pyspark.sql import functions as F

    rows = [(1, 1), (2, 0), (5, None), (None, 1), (8, 0), (8, 1)]
    labels = spark.createDataFrame(rows, f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        model = operator.fit(odd_docs, known, F.lit(True))
        scores = [r.score for r in operator.score(odd_docs, model).collect()]
        assert len(scores) == len(ODD_ROWS) and all(0 <= s <= 1 for s in scores)
        assert operator.score(no_docs, model).count() == 0


def test_quality_learns_from_words_and_their_shapes():
    # Made-up texts: shouted ones are bad.
    rows = [(f"THIS IS{' VERY' * k} LOUD!!", 0) for k in range(20)] + [(f"this is{' very' * k} calm.", 1) for k in range(20)]
    weights = quality.learn(rows)
    low, high = (quality._score(weights, *quality.features(t)) for t in ("SOMETHING ELSE!!", "something else."))
    assert low < 0.5 < high


def plain_features(text):
    """Places and shares of a text's n-grams, word by word."""
    mask, mix = (1 << 64) - 1, 0x9E3779B97F4A7C15
    words, shapes = [], []
    for word in (text or "").split():
        signs = re.search(r"[^\w\s]+$", word)
        stem = word[: signs.start()] if signs else word
        case = "none" if not stem else "upper" if stem.isupper() else "title" if stem[0].isupper() else "lower"
        shape = xxhash.xxh3_64_intdigest(f"{case} {signs[0] if signs else ''}") & 0xFFFFFFFF
        hashed = xxhash.xxh3_64_intdigest(word.lower()) >> 32
        shapes.append(0x5A if words and words[-1] == hashed else shape)
        words.append(hashed)
    pairs = [[a * mix & mask ^ b for a, b in zip(kind, kind[1:])] for kind in (words, shapes)]
    kinds = [words, shapes, *pairs]
    places = [((gram ^ k) * mix & mask) >> 46 for k, grams in enumerate(kinds) for gram in grams]
    return places, [np.float32(1 / len(grams)) for grams in kinds for _ in grams]


def test_quality_features_of_texts_taken_together():
    # Made-up texts: a text's last word begins the next one, and several have one word, none or null.
    texts = [
        "A word, a WORD and and", "and more", "more", "", None, " \t\n", "more", "!?", "x_ y__ ⓐ ²!", "\u3000Ünï\x1cßtraße…\u2003日本 ",
        *(t for _, t in ODD_ROWS), "end",
    ]
    found = list(quality.text_features(pa.array(texts)))
    assert len(found) == len(texts)
    for text, (places, shares) in zip(texts, found):
        want, parts = plain_features(text)
        assert places.tolist() == want and shares.tolist() == parts
    assert not list(quality.text_features(pa.array([], pa.string())))


@pytest.mark.parametrize(
    "text, kinds",
    [
        ("The idiot left.", {"i": 1}),
        ("You are an idiot.", {"ia": 1}),
        ("He is not an idiot.", {"ina": 1}),
        ("They wrote that he is an idiot.", {"ira": 1}),
        ("I never said it. What an idiot!", {"i": 1}),
        ("I will kill you\nidiot", {"t": 1, "i": 1}),
        ("A fine day.", {}),
    ],
)
def test_clauses_match_by_kind(text, kinds):
    found = toxicity.matches(text, toxicity.Lexicon([]))
    assert {k: n for k, n in zip(toxicity._KINDS, found) if n} == kinds


def test_texts_searched_together_match_as_each_alone():
    # Made-up texts with insults and threats at their ends, between accents and signs, and in letters that change their length in lower case.
    texts = [
        "idiot", "You IDIOT", "an idiot’s kill's", "établi idiots idioté", "I'll_kill2him", "je le tuerai", "TUERAİM TUERAİ", "tué", "Étué tuée",
        "ΒΛΆΚΑΣ", "βλάκας.", "βλάκασ", "GROBBİ", "un-grobby", "ungrobby", "he said'grob", "l’ami l'ami lami", "²grobb", "kill\x00", "\nkill\n", "", " ", "A fine day.",
    ]
    stems = ["βλάκας", "grobb", "l'am"]
    alone = [toxicity.matches(text, toxicity.Lexicon(stems)).tolist() for text in texts]
    assert [found.tolist() for found in toxicity.all_matches(texts, toxicity.Lexicon(stems))] == alone
    assert 10 < sum(map(any, alone)) < len(texts) and not toxicity.all_matches([], toxicity.Lexicon([]))


def test_texts_without_insults_and_threats_are_not_read_word_by_word():
    lexicon = toxicity.Lexicon(["grobb"])
    toxicity.all_matches(["A fine day for you.", "Nobody said skills matter."], lexicon)
    assert not lexicon
    toxicity.all_matches(["A grobby day."], lexicon)
    assert lexicon


def test_aimed_insults_weigh_more_than_reported_ones():
    lexicon = toxicity.Lexicon([])
    aimed, plain, reported = (
        toxicity.PRIOR.score(toxicity.matches(t, lexicon)) for t in ("you idiot", "an idiot", "she wrote idiot")
    )
    assert aimed > plain > reported


def test_stems_are_learned_from_many_texts_but_not_from_copies():
    # Made-up words: "grobb..." is an insult, "copied" stands in copies of one toxic text.
    names = [a + b for a in "bcdfghklmnprst" for b in ("ala", "eno", "ilu", "oma", "uri", "ysa")]
    rows = [(f"some {a} grobb{'xyz'[k % 3]} {b} here", 1) for k, (a, b) in enumerate(zip(names[:30], names[1:]))]
    rows += [("one copied text grobbx it is", 1)] * 30 + [(f"some {a} plain {b} here", 0) for a in names[:14] for b in names[:14]]
    assert toxicity.insulting_stems(rows) == ["grobb"]


def test_stems_that_many_clean_texts_have_too_are_dropped_wherever_those_stand(monkeypatch):
    # Made-up words: "grobb" is in one clean text, "vagur" in several, first or last.
    monkeypatch.setattr(toxicity, "TOGETHER", 10)
    names = [a + b for a in "bcdfghklmnprst" for b in ("ala", "eno", "ilu", "oma", "uri", "ysa")]
    toxic = [(f"{a} grobb vagur {b}", 1) for a, b in zip(names[:40], names[1:])]
    clean = [(f"some {a} plain {b} here", 0) for a in names[:14] for b in names[:14]]
    both = [("only grobb", 0)] + [(f"{a} vagur", 0) for a in names[:5]]
    for rows in (toxic + both + clean, clean + toxic + both, both[::-1] + clean + toxic):
        assert toxicity.insulting_stems(rows) == ["grobb"]


def test_threats_and_both_apostrophes_are_read():
    lexicon = toxicity.Lexicon([])

    def kinds(text):
        return {k: n for k, n in zip(toxicity._KINDS, toxicity.matches(text, lexicon)) if n}

    assert kinds("They killed him") and kinds("Someone will hurt you badly")
    assert kinds("He isn’t stupid") == kinds("He isn't stupid") == {"ina": 1}
