import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.language import LanguageIdentifier, is_held_out
from forecourt.llm.queries import document_languages
from tests.llm.support import documents, with_conflicting_columns
from tests.support import make_df, collect_rows

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_TEXTS = {
    "de": "der hund und die katze schlafen in der wohnung und die zeitung liegt",
    "en": "the dog and the cat are sleeping in the house while thinking",
    "ru": "собака и кошка спят в доме",
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [(None, text, lang) for lang, text in TRAINING_TEXTS.items()] + [
        (1, None, "xx"),
        (2, "unlabelled words", None),
    ]
    return LanguageIdentifier.fit(
        with_conflicting_columns(make_df(spark, SCHEMA, rows), "language", "draw")
    )


def naive_predict_language(text):
    def extract_features(word, length):
        return (
            [f" {word} "[i : i + length] for i in range(len(word) + 3 - length)]
            if length
            else [word]
        )

    counts = {
        (lang, length): Counter(
            feature
            for word in training_text.split()
            for feature in extract_features(word, length)
        )
        for lang, training_text in TRAINING_TEXTS.items()
        for length in range(6)
    }
    words = re.findall(r"[^\W\d_]+", text.lower())
    scores = dict.fromkeys(TRAINING_TEXTS, 0.0)
    for word in words:
        for length in (0, 5, 4, 3, 2, 1):
            known_ngrams = [
                ngram
                for ngram in extract_features(word, length)
                if any(counts[lang, length][ngram] for lang in TRAINING_TEXTS)
            ]
            if known_ngrams:
                for lang in TRAINING_TEXTS:
                    lang_counts = counts[lang, length]
                    scores[lang] += sum(
                        math.log(lang_counts[ngram] / lang_counts.total() or 1e-7)
                        for ngram in known_ngrams
                    ) / len(known_ngrams)
                break
    best_lang = max(scores, key=lambda lang: round(scores[lang], 6))
    return best_lang, 1 / sum(
        math.exp((score - scores[best_lang]) / math.sqrt(len(words)))
        for score in scores.values()
    )


def test_predictions_match_reference_backoff_model(spark, identifier):
    texts = [
        "The HOUSE",
        "in",
        "drinking",
        "Rechnung",
        "КОШКАМИ",
        "qqq",
        "der 12 cat-zeitungen, и",
        "x" * 5000,
    ]
    predictions = identifier.predict(
        with_conflicting_columns(documents(spark, texts), "lang_pred")
    ).orderBy("doc_id")
    assert collect_rows(predictions, "lang_pred", "score") == [
        pytest.approx(naive_predict_language(text), abs=1e-5) for text in texts
    ]
    assert collect_rows(predictions, "lang_pred")[2:5] == [("en",), ("de",), ("ru",)]


def test_long_text_is_not_truncated(spark, identifier):
    text = "the house " * 100_000 + "der hund " * 200_000
    assert collect_rows(identifier.predict(documents(spark, [text])), "lang_pred") == [
        ("de",)
    ]


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    docs = with_conflicting_columns(
        documents(spark, [None, "", " \n", "12 + ½ 😀", "́", "the cat", "the cat"])
    )
    assert (
        collect_rows(
            identifier.predict(docs).filter("doc_id < 5"), "lang_pred", "score"
        )
        == [("und", 0)] * 5
    )
    assert sorted(collect_rows(identifier.drop_unidentified(docs))) == sorted(
        collect_rows(docs.filter("doc_id >= 5"))
    )


def test_unknown_script_is_assigned_a_training_language_but_dropped(spark, identifier):
    docs = documents(spark, ["日本語のテキスト"])
    assert collect_rows(identifier.predict(docs), "lang_pred")[0][0] in TRAINING_TEXTS
    assert identifier.drop_unidentified(docs).count() == 0


def test_handles_ties_and_empty_input(spark, identifier):
    tied_docs = make_df(
        spark, SCHEMA, [(1, "same", "a"), (2, "same", "b"), (2, "same", "b")]
    )
    assert set(
        collect_rows(
            LanguageIdentifier.fit(tied_docs).predict(tied_docs), "lang_pred", "score"
        )
    ) == {("b", 0.5)}
    assert set(
        collect_rows(
            LanguageIdentifier.fit(tied_docs.limit(0)).predict(tied_docs),
            "lang_pred",
            "score",
        )
    ) == {("und", 0)}
    assert identifier.predict(tied_docs.limit(0)).count() == 0


def test_held_out_documents_are_identified_without_their_labels(
    spark, sample, tmp_path
):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    masked_lang = F.when(is_held_out(F.col("doc_id")), "hidden").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out = (
        document_languages(spark, str(tmp_path)).filter("held_out").join(docs, "doc_id")
    )
    pairs = collect_rows(held_out, "lang", "lang_pred")
    assert len(pairs) > 150 and sum(
        lang == lang_pred for lang, lang_pred in pairs
    ) >= 0.98 * len(pairs)
