import random
import re
import sys
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from lodgeflow.llm.batches import training_sample
from lodgeflow.llm.language_id import fit_language_model, framed_pieces, hashed_grams, identify_language, train_language_model
from lodgeflow.llm.line_quality import clean_lines, judge, line_fails
from lodgeflow.llm.quality_classifier import BUCKETS, QualityModel, fit_quality_model, score_quality, subword_features
from lodgeflow.llm.word_cache import HOLDER, held_by_worker, release_held


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    repeated = {j for i, run in enumerate(runs) if times[run] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_reading():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "b", " ", " ", "\n", "#", "é", "\u00a0", "c d e f g "], k=rng.randint(0, 60)))
        assert judge(text, 0.5)[:5] == plain_counts(text)


def test_lines_fail_by_rule_and_documents_by_loss(spark):
    good = ("The river town held its market under the old bridge.\nFarmers came early and left late.\n"
            "Nobody minded the rain, which fell for most of the season.")
    menu = "Home | News | Shop | Help\nProducts > Tools > Saws > New\nAll rights reserved."
    rows = {r.id: r for r in clean_lines(spark.createDataFrame(
        [(1, good), (2, good + "\n" + menu), (3, menu)], "id int, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text == good
    assert rows[2].kept and rows[2].clean_text == good and rows[2].n_failed_words > 0
    assert not rows[3].kept


def test_lines_of_repeated_punctuation_marks_fail():
    # Made-up text.
    loud = "Buy!! our?? new!! lamps!! now?? and!! save!! half!! your?? money!! today!!"
    calm = "Nobody minded the rain ... it fell for most of the season, and then it stopped!!"
    assert judge(f"{calm}\n{loud}", 0.5)[-2:] == (True, calm) and not judge(loud, 0.5)[-2]


def test_phrases_count_as_whole_words_only():
    assert not line_fails("She kept a blog in French.") and line_fails("Please log in!") and line_fails("LOG IN")


def test_odd_rows_get_verdicts(odd_documents, no_documents):
    rows = {r.doc_id: r for r in clean_lines(odd_documents).collect()}
    assert rows[1].kept and rows[1].n_words == len(rows[1].text.split()) and rows[1].score == "own"
    assert not rows[4].kept and rows[4].n_words == 0
    assert rows[10].base_failed and rows[10].n_repeat_words == 60_000
    assert clean_lines(no_documents).count() == 0


def held_out(key):
    return zlib.crc32(str(key).encode()) % 5 == 0


def test_language_accuracy_on_rows_it_has_not_seen(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learned = docs.filter("crc32(cast(doc_id as string)) % 5 != 0")
    rows = identify_language(docs, fit_language_model(learned, per_language=100)).collect()
    unseen = [r.lang == r.lang_pred for r in rows if held_out(r.doc_id)]
    assert np.mean(unseen) > 0.97 and all(0 <= r.score <= 1 for r in rows)


def test_training_sample_keeps_its_bound(spark):
    docs = spark.createDataFrame([(1, f"copy {i}", "en") for i in range(200)] + [(i, f"text {i}", "de") for i in range(2, 300)] + [(None, "x", "fr")],
                                 "doc_id long, text string, lang string")
    for most in (50, 250):
        rows = training_sample(docs, docs, "doc_id", "text", "lang", most)
        assert Counter(label for _, label in rows) == {"en": min(200, most), "de": min(298, most)} and len(set(rows)) == len(rows)
    assert training_sample(docs, docs, "doc_id", "text", "lang", 50) == training_sample(docs.repartition(7), docs, "doc_id", "text", "lang", 50)


def test_language_of_odd_rows(odd_documents, no_documents):
    rows = {r.doc_id: r for r in identify_language(odd_documents, fit_language_model(odd_documents)).collect()}
    assert all(rows[i].lang_pred == "und" and rows[i].score == 0 for i in (4, 5, 6, 7))
    assert rows[1].lang_pred == "en"
    untrained = fit_language_model(no_documents)
    assert {r.lang_pred for r in identify_language(odd_documents, untrained).collect()} == {"und"}


def test_quality_accuracy_on_rows_it_has_not_seen(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    model = fit_quality_model(docs, labels.filter("crc32(cast(doc_id as string)) % 5 != 0"))
    rows = score_quality(docs, model).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows if held_out(r.doc_id)]) > 0.95


def test_quality_of_odd_rows(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (10, 0)], "doc_id long, quality int")
    rows = score_quality(odd_documents, fit_quality_model(odd_documents, labels)).collect()
    assert len(rows) == 12 and all(0 <= r.score <= 1 for r in rows)
    fit_quality_model(odd_documents, labels.limit(0))


@pytest.mark.parametrize("texts", [["", "a", "the cat", " é "], ["b", "b b"]])
def test_features_do_not_depend_on_neighbours(texts):
    buckets, owner = subword_features(texts)
    for i, text in enumerate(texts):
        assert sorted(buckets[owner == i]) == sorted(subword_features([text])[0])


def test_long_texts_score_the_same_in_pieces():
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "bc ", "bc ", "É", " \n", "Σ ", "1", "\u00a0"], k=n)) for n in (0, 1, 5, 300, 900)]
    model = QualityModel(np.random.default_rng(2).normal(size=BUCKETS), 0.1)
    assert model.scores(texts, most_chars=7) == pytest.approx(model.scores(texts))
    for text in texts:
        whole, pieces = (Counter(hashed_grams(framed_pieces(text, n))[0].tolist()) for n in (10_000, 7))
        assert {g: n for g, n in whole.items() if g} == {g: n for g, n in pieces.items() if g}


def test_memory_of_language_scores_does_not_follow_the_number_of_texts():
    # Made-up texts.
    model = train_language_model([("the old bridge", "en"), ("die alte Mühle", "de")] * 10)
    texts = ["the old bridge near the mill " * 70] * 900
    tracemalloc.start()
    scores = model.probabilities(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000 and np.array_equal(scores, np.repeat(model.probabilities(texts[:1]), 900, axis=0))


def test_a_worker_frees_what_it_held(monkeypatch):
    monkeypatch.delitem(sys.modules, HOLDER, raising=False)
    release_held()  # a new worker holds nothing
    made = []
    for _ in range(2):
        held_by_worker("words", lambda: made.append(1))
    release_held()
    held_by_worker("words", lambda: made.append(1))
    assert len(made) == 2
