import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from aidlens.llm import queries
from aidlens.llm.language import LanguageModel, estimate_proportions, select_mixture
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    check_and_select_retained,
    read_stored_rows,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na"],
    "bb": ["str", "ü", "ng", "ch"],
    "cc": ["zé", "vou", "eu", "qui"],
}


def generate_language_text(lang, num_words, seed=0):
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_language_text(lang, 200, doc_id), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 5)
    ]
    unusable_rows = [
        (90, None, "dd"),
        (91, "123", "ee"),
        (92, "text", None),
        (93, "text", "und"),
    ]
    return LanguageModel.fit(documents(spark, rows + unusable_rows, LABELLED_SCHEMA))


def identify(spark, model, texts):
    df = documents(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in sorted(
            df.select("doc_id", model.identify(col("text"))).collect()
        )
    ]


def test_identifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text", "lang")
    held_out_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_rows = [
        (doc_id, text, "xx" if doc_id in held_out_labels else lang)
        for doc_id, text, lang in rows
    ]
    documents(spark, masked_rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = queries.language_id(spark, str(tmp_path)).collect()
    assert (
        len(predictions) == len(rows)
        and {row.doc_id for row in predictions if row.held_out}
        == held_out_labels.keys()
    )
    assert (
        np.mean(
            [
                row.lang_pred == held_out_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "xx" for row in predictions)


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    trilingual_text = " ".join(generate_language_text(lang, 50) for lang in SYLLABLES)
    texts = [
        generate_language_text("bb", 100_000).upper(),
        f"{generate_language_text('aa', 70)} {generate_language_text('cc', 30)}",
        trilingual_text,
    ]
    monolingual, bilingual, trilingual = identify(spark, model, texts)
    assert model.languages == ("aa", "bb", "cc")
    assert tuple(monolingual) == ("bb", 1.0, {"bb": 1.0})
    assert bilingual.lang == "aa" and bilingual.shares == pytest.approx(
        {"aa": 0.7, "cc": 0.3}, abs=0.01
    )
    assert trilingual.shares == pytest.approx(dict.fromkeys(SYLLABLES, 1 / 3), abs=0.01)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = identify(spark, model, [None, "", " \n", "12 + 3!", "🙂 — ²"])
    assert [tuple(row) for row in predictions] == [("und", 0.0, {})] * 5


def test_unknown_language_gets_known_label_with_zero_score(spark, model):
    unknown, *edge_cases = identify(
        spark, model, ["совсем другой язык", *(text for _, text in EDGE_CASE_ROWS[3:])]
    )
    assert (unknown.score, unknown.shares) == (0.0, {"und": 1.0})
    assert all(row.lang in SYLLABLES for row in [unknown, *edge_cases])


def test_filter_keeps_documents_mostly_in_target_languages(spark, model):
    known_rows = [
        (None, generate_language_text("aa", 9)),
        (1, generate_language_text("bb", 9)),
        (1, generate_language_text("bb", 9)),
    ]
    df = documents(
        spark,
        [
            *known_rows,
            (2, None),
            (3, "42"),
            (4, "другой " * 30 + generate_language_text("aa", 9)),
        ],
    )
    assert_rows(check_and_select_retained(model.keep(df), df), known_rows)
    assert_rows(
        check_and_select_retained(model.keep(df, wanted=["aa"]), df), known_rows[:1]
    )


def test_proportions_maximise_likelihood_and_penalty_controls_mixture_size():
    likelihoods = np.random.default_rng(0).random((2, 400)) ** 4
    grid = np.linspace(0, 1, 1001)
    log_likelihoods = np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(
        axis=1
    )
    proportions = estimate_proportions(likelihoods)
    assert proportions[0] == pytest.approx(grid[log_likelihoods.argmax()], abs=0.005)
    gain = log_likelihoods.max() - np.log(likelihoods[proportions.argmax()]).sum()
    assert [
        np.count_nonzero(select_mixture(likelihoods, gain + margin))
        for margin in (-1, 1)
    ] == [2, 1]


def test_breaks_language_ties_alphabetically(spark):
    tied_model = LanguageModel.fit(
        documents(
            spark, [(1, "same words", "yy"), (2, "same words", "xx")], LABELLED_SCHEMA
        )
    )
    assert identify(spark, tied_model, ["same words"])[0].lang == "xx"


def test_fit_and_filter_handle_empty_input(spark, model):
    empty_df = documents(spark, [], LABELLED_SCHEMA)
    assert identify(spark, LanguageModel.fit(empty_df), ["words"])[0].lang == "und"
    assert model.keep(empty_df).collect() == []
