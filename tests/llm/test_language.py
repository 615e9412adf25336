"""Tests for training and applying the byte-level language classifier on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pytest

from pickcast.llm.byte_network import ByteNetwork, NetworkSettings
from pickcast.llm.language import (
    identify_language,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    Doc,
    assert_conflicting_columns_preserved,
    create_docs_df,
    make_edge_case_docs,
    with_conflicting_columns,
)
from tests.support import get_query_plan

# The first two languages have identical letter frequencies, so only filters wider than one byte can distinguish them.
SYLLABLES = {
    "forward": ["abc", "def", "ghi"],
    "backward": ["cba", "fed", "ihg"],
    "rare": ["да", "нет", "ко"],
}


def make_language_text(language: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def labelled(doc_ids: range) -> list[Doc]:
    languages = ["forward"] * 14 + ["backward"] * 5 + ["rare"]
    return [
        Doc(i, make_language_text(languages[i % 20], 2 + i % 97, i), languages[i % 20])
        for i in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [
        Doc(1, None, "null text"),
        Doc(2, "12 34", "no letter"),
        Doc(3, make_language_text("rare", 9), None),
    ]
    return train_language_model(
        with_conflicting_columns(
            create_docs_df(spark, labelled(range(400)) + invalid_docs)
        ),
        120,
    )


def test_classifies_held_out_docs(spark, model):
    assert model.languages == ("backward", "forward", "rare")
    predictions_df = identify_language(
        create_docs_df(spark, labelled(range(400, 600))), model
    )
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert "Exchange" not in get_query_plan(predictions_df)


def test_prediction_uses_full_text_and_ignores_case(model):
    mixed_text = (
        f"{make_language_text('forward', 2000)} {make_language_text('backward', 6000)}"
    )
    predictions = model.guess(
        [mixed_text.encode(), make_language_text("rare", 5).upper().encode()]
    )
    assert predictions == [
        ("backward", pytest.approx(0.75, abs=0.03)),
        ("rare", pytest.approx(1, abs=0.03)),
    ]


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained_model = train_language_model(
        create_docs_df(spark, labelled(range(400))[::-1] * 2).repartition(5), 120
    )
    assert all(
        np.array_equal(retrained_model.network.weights[name], values)
        for name, values in model.network.weights.items()
    )


def test_edge_case_docs_are_classified_only_if_they_contain_letters(spark, model):
    rows = identify_language(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_docs())), model
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_docs())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_conflicting_columns_preserved(rows)


def test_filters_by_min_score_and_language(spark, model):
    texts = [
        make_language_text("forward", 30),
        make_language_text("rare", 30),
        f"{make_language_text('forward', 99)} {make_language_text('backward', 99)}",
        "1.",
        None,
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [Doc(i, text, None) for i, text in enumerate(texts)])
    )
    filtered_df = filter_by_language(docs_df, model, min_score=0.7)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [0, 1]
    assert [
        row.doc_id
        for row in filter_by_language(docs_df, model, languages=("rare",)).collect()
    ] == [1]


def test_untrained_model_predicts_undetermined(spark):
    untrained_model = train_language_model(create_docs_df(spark, []))
    assert identify_language(
        create_docs_df(spark, [Doc(1, "words")]), untrained_model
    ).first()[-2:] == ("und", 0)
    assert (
        filter_by_language(create_docs_df(spark, []), untrained_model).collect() == []
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        3, NetworkSettings(embedding_size=2, widths=(1, 3), filters_per_width=2)
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(6, size=(5, 9), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def perturb_and_compute_loss(name, index, step):
        network.weights[name][index] += step
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        assert gradient.any()
        for index in zip(*np.nonzero(gradient)):
            loss_plus, loss_minus, _ = (
                perturb_and_compute_loss(name, index, step)
                for step in (1e-6, -2e-6, 1e-6)
            )
            assert gradient[index] == pytest.approx(
                (loss_plus - loss_minus) / 2e-6, abs=1e-6
            )
