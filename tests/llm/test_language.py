import random
import zlib

import numpy as np
import pytest

from pointshoal.llm import queries, subword_model
from pointshoal.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
    load_language_model,
    save_language_model,
)
from tests.llm import corpora
from tests.llm.corpora import SYLLABLES, prose
from tests.support import make_df, read_table_rows

SCHEMA = "doc_id long, text string, lang string"
LABELED_DOCS = [
    (n, prose(n, 300, language), language)
    for n, language in enumerate([*SYLLABLES] * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_df(spark, LABELED_DOCS, SCHEMA))


def predict_languages(spark, model, texts):
    docs_df = make_df(spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA)
    return sorted(identify_languages(docs_df, model).collect())


def test_identifies_language_of_held_out_documents(spark, corpus):
    docs = read_table_rows(corpus, "documents")
    predictions = queries.language_id(spark, corpus).collect()
    assert len(predictions) == len(docs) and all(
        0 <= row.score <= 1 for row in predictions
    )
    predictions_by_id = {row.doc_id: row for row in predictions}
    correct = []
    for doc in docs:
        row = predictions_by_id[doc["doc_id"]]
        assert row.held_out == (
            doc["doc_id"] is not None
            and zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        if row.held_out and doc["lang"]:
            correct.append(row.lang_pred == doc["lang"] and not row.rejected)
    assert sum(correct) >= 0.97 * len(correct)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_mask = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(40)]
    rows = [
        (n, prose(n, 50, "de" if held_out else "en"), "de" if held_out else "en")
        for n, held_out in enumerate(held_out_mask)
    ]
    predictions = queries.language_id(
        spark, corpora.write(tmp_path, documents=rows)
    ).collect()
    assert {row.lang_pred for row in predictions} == {"en"}


def test_unknown_scripts_and_gibberish_are_rejected(spark, model):
    texts = [
        "это совсем другой язык, которого модель не видела",
        "xqzj kvvw yyzx qqkj bbxv zzqk jjxw",
        None,
        "42",
    ]
    assert all(row.rejected for row in predict_languages(spark, model, texts))
    assert drop_unidentified(
        make_df(spark, [*LABELED_DOCS, (-1, texts[0], "en")], SCHEMA), model
    ).count() == len(LABELED_DOCS)


@pytest.mark.parametrize("alphabet", ["абвгдежзиклмн", "αβγδεζηθικλμ", "xqzjkvwyb"])
def test_rejection_is_robust_to_hash_collisions(spark, model, alphabet):
    rng = random.Random(0)
    texts = [
        " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(10))
        for _ in range(100)
    ]
    assert all(row.rejected for row in predict_languages(spark, model, texts))


def test_single_word_scores_are_calibrated(spark, model):
    labels = [*SYLLABLES] * 200
    predictions = predict_languages(
        spark, model, [prose(-n, 1, language) for n, language in enumerate(labels)]
    )
    accuracy = np.mean(
        [row.lang_pred == language for row, language in zip(predictions, labels)]
    )
    assert abs(np.mean([row.score for row in predictions]) - accuracy) < 0.05


def test_prediction_uses_full_text(spark, model, monkeypatch):
    text = f"{prose(1, 5_000, 'en')} {prose(2, 20_000, 'de')}"
    assert predict_languages(spark, model, [text])[0].lang_pred == "de"
    chunked_logits = model.logits(text)
    monkeypatch.setattr(subword_model, "CHARS_AT_ONCE", len(text))
    assert np.allclose(model.logits(text), chunked_logits, atol=1e-2)


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    assert np.array_equal(
        fit_language_model(make_df(spark, LABELED_DOCS[::-1], SCHEMA, 7)).weights,
        model.weights,
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    texts = [prose(1, 2, "de"), prose(2, 40, "fr"), "xqzj kvvw yyzx", None]
    path = f"{tmp_path}/model"
    save_language_model(spark, model, path)
    assert predict_languages(
        spark, load_language_model(spark, path), texts
    ) == predict_languages(spark, model, texts)


def test_sampling_retains_rare_language_despite_many_duplicates(spark):
    rows = [(n, prose(n if n % 3 else 0, 60), "en") for n in range(1500)] + [
        (-1, prose(1, 400, "fr"), "fr")
    ]
    sampled_model = fit_language_model(
        make_df(spark, rows, SCHEMA), sample_documents=100
    )
    assert [
        row.lang_pred
        for row in predict_languages(
            spark, sampled_model, [prose(-5, 30), prose(-5, 30, "fr")]
        )
    ] == ["en", "fr"]


def test_without_labels_only_texts_without_letters_are_rejected(spark):
    assert (
        fit_language_model(
            make_df(spark, [(1, "words", None), (2, "123", "en")], SCHEMA)
        )
        is None
    )
    assert [row[-3:] for row in predict_languages(spark, None, ["words", "123"])] == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_scores_match_reference_implementation(spark, model):
    texts = [
        prose(n, size, language)
        for n, size in enumerate([1, 2, 9, 3_000])
        for language in SYLLABLES
    ]
    for text, row in zip(
        texts,
        predict_languages(
            spark, model, [f"1. {text.replace(' ', ', ')}!" for text in texts]
        ),
    ):
        padded_text, buckets = f" {text} ", []
        for start in range(len(padded_text)):
            ngram_hash = 0
            for char in padded_text[start : start + subword_model.LONGEST_GRAM]:
                ngram_hash = (
                    (ngram_hash + ord(char)) * int(subword_model.MULTIPLIER) % 2**32
                )
                buckets.append(ngram_hash >> 32 - subword_model.BUCKET_BITS)
        scale = (
            model.sharpness
            * min(len(padded_text) / subword_model.PASSAGE_CHARS, 1) ** model.growth
        )
        odds = np.exp(
            model.embeddings[buckets].mean(axis=0, dtype=float) @ model.weights * scale
            + model.log_priors
        )
        best = odds[:-1].argmax()
        assert (row.lang_pred, row.score) == (
            model.languages[best],
            pytest.approx(odds[best] / odds.sum(), abs=1e-4),
        )
