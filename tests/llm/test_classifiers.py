"""Held-out accuracy and edge cases of the language, toxicity and quality models."""

from __future__ import annotations

import numpy as np

from courtside.llm.language import fit_language_model, identify_languages, keep_known_languages, train_language_model
from courtside.llm.quality import fit_quality_model, grade_texts, train_quality_model
from courtside.llm.texts import training_sample
from courtside.llm.toxicity import fit_toxicity_model, score_toxicity, train_toxicity_model

# Invented languages: words drawn from small syllable sets.
SYLLABLES = {
    "xx": ["ba", "lo", "mi", "tor"], "yy": ["schu", "eck", "ung", "pf"], "zz": ["ba", "lo", "ne", "ski"],
}


def _text(rng, lang, words=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(words))


def test_language_is_learned_and_unknown_scripts_are_rejected():
    rng = np.random.default_rng(1)
    langs = [("xx", "yy")[i % 2] for i in range(300)]
    texts = [_text(rng, lang) for lang in langs]
    model = train_language_model(texts[:200], langs[:200])
    found = model.predict([*texts[200:], "", "42 ?"])
    assert list(found["lang_pred"]) == [*langs[200:], "und", "und"]
    assert list(found["rejected"]) == [False] * 100 + [True] * 2
    assert ((found["score"] >= 0) & (found["score"] <= 1)).all()


def test_a_language_without_labels_is_rejected_and_two_known_ones_are_not():
    rng = np.random.default_rng(5)
    langs = [("xx", "yy")[i % 2] for i in range(300)]
    model = train_language_model([_text(rng, lang) for lang in langs], langs)
    foreign = [_text(rng, "zz") for _ in range(50)]
    both = [f"{_text(rng, 'xx', 30)} {_text(rng, 'yy', 30)}" for _ in range(50)]
    assert model.predict(foreign)["rejected"].all()
    assert not model.predict([*both, "balo", "schuung"])["rejected"].any()


def test_toxic_words_are_found_in_long_texts_and_when_misspelt():
    # The hostile words are made up for this test.
    rng = np.random.default_rng(2)
    hostile = ["grumblefrotz", "snarkwaffle", "blitherdunk"]
    toxic = np.array([i % 5 == 0 for i in range(600)]).astype(int)
    texts = [_text(rng, "xx", 150) + (f" {rng.choice(hostile)} " if y else " ") + _text(rng, "yy", 50) for y in toxic]
    model = train_toxicity_model(texts[:400], toxic[:400])
    score = model.predict(texts[400:])["score"]
    assert ((score >= 0.7) == toxic[400:]).mean() > 0.98
    assert model.predict(["balo grumblefrozt lomi", "balo tormi lomi"])["score"].round().tolist() == [1, 0]


def test_a_clean_text_with_a_toxic_word_does_not_turn_it_off():
    # The hostile words are made up for this test.
    rng = np.random.default_rng(4)
    hostile = ["grumblefrotz", "snarkwaffle", "blitherdunk"]
    toxic = np.array([i % 5 == 0 for i in range(400)]).astype(int)
    texts = [_text(rng, "xx", 50) + (f" {rng.choice(hostile)} " if y else " ") + _text(rng, "yy", 50) for y in toxic]
    quotes = [f"{_text(rng, 'xx', 50)} {word}" for word in hostile]
    model = train_toxicity_model([*texts, *quotes], np.r_[toxic, 0, 0, 0])
    score = model.predict([*(f"balo {word} lomi" for word in hostile), "balo tormi lomi"])["score"]
    assert (score >= 0.7).tolist() == [True, True, True, False]


def test_quality_grades_are_ordered():
    rng = np.random.default_rng(3)
    grades = rng.integers(0, 3, 450)
    texts = [_text(rng, "xx", 40).replace(" ", ("### ", "# ", " ")[g]) for g in grades]
    model = train_quality_model(texts[:300], grades[:300])
    found = model.predict(texts[300:])
    assert (np.diff(model.thresholds) > 0).all()
    assert np.corrcoef(found["expected_grade"], grades[300:])[0, 1] > 0.9


def test_odd_rows_get_one_result_each(odd_docs, no_docs):
    one_label = odd_docs.selectExpr("doc_id", "text", "0 as toxic", "1 as grade")
    operators = [
        lambda d: identify_languages(d, fit_language_model(odd_docs)),
        lambda d: score_toxicity(d, fit_toxicity_model(one_label)),
        lambda d: grade_texts(d, fit_quality_model(one_label)),
    ]
    for operator in operators:
        assert operator(odd_docs).count() == 8 and operator(no_docs).count() == 0


def test_language_stage_keeps_columns_and_drops_texts_without_letters(spark, odd_docs, no_docs):
    kept = keep_known_languages(spark, odd_docs, "")
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 5, 5, 6]
    assert keep_known_languages(spark, no_docs, "").count() == 0


def test_training_rows_are_bounded_in_number_and_size_and_stay_the_same(spark):
    rows = spark.range(5_000).selectExpr("id as doc_id", "repeat('é', cast(id % 100 as int)) as text")
    picked = [{r.doc_id for r in training_sample(rows.repartition(n, "text"), 300, 100).collect()} for n in (3, 7)]
    assert picked[0] == picked[1] and 200 < len(picked[0]) <= 300
    assert all(doc_id % 100 <= 50 for doc_id in picked[0])
