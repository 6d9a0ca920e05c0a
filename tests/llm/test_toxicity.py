from __future__ import annotations

import random

import pytest

from shopweave.llm import queries
from shopweave.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.comparison import data_dir, collect_sorted_rows, fetch_sql_row
from tests.llm.corpora import create_documents_df, prose, table

# Made-up words that stand in for insults.
INSULTS = ["grobnick", "snarfle", "blargh", "twerpish"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(rng, words):
    return " ".join(
        f"{prose(rng, 30)} {rng.choice(INSULTS)}" for _ in range(words // 30)
    )


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(5)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)]
    texts = [
        (doc_id, (insulting if toxic else prose)(rng, 60 * 2 ** (doc_id % 5)))
        for doc_id, toxic in labels
    ]
    texts += [texts[0], (700, None), (701, ""), (None, "no id"), (702, "no label")]
    texts, labels = [*texts, (703, "blargh" * 20_000)], [*labels, (703, 1)]
    return texts, [*labels, labels[0], (700, 1), (701, 0), (None, 1), (702, None)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_toxicity_model(
        create_documents_df(spark, examples[0]), table(spark, LABEL_SCHEMA, examples[1])
    )


def test_classifies_unseen_texts_regardless_of_length(spark, chance, model):
    toxic_texts = [insulting(chance, word_count) for word_count in (60, 300, 30_000)]
    toxic_texts += [
        toxic_texts[0].upper(),
        f"{prose(chance, 20_000)} {insulting(chance, 300)}",
    ]
    clean_texts = [prose(chance, word_count) for word_count in (1, 60, 300, 100_000)]
    clean_texts += [None, "", "?!", "x" * 10**6]
    rows = [(None, clean_texts[1]), *enumerate(clean_texts + toxic_texts)]
    scores = collect_sorted_rows(
        score_toxicity(create_documents_df(spark, rows), model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [
        text in toxic_texts for _, text in rows
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores[0][1] == scores[2][1]

    filtered_df = drop_toxic(create_documents_df(spark, rows), model)
    assert collect_sorted_rows(filtered_df, "doc_id", "text", "score") == [
        (doc_id, text, "extra") for doc_id, text in rows if text in clean_texts
    ]


def test_training_is_independent_of_row_order(spark, examples, model):
    texts, labels = (rows[::-1] for rows in examples)
    shuffled_df = create_documents_df(spark, texts).repartition(5)
    assert (
        train_toxicity_model(shuffled_df, table(spark, LABEL_SCHEMA, labels)) == model
    )


def test_model_trained_on_small_sample_filters_toxic_text(spark, chance, examples):
    docs_df = create_documents_df(spark, examples[0])
    labels_df = table(spark, LABEL_SCHEMA, examples[1])
    small_sample_model = train_toxicity_model(
        docs_df, labels_df, texts_per_class=60, bytes_per_class=150_000
    )
    rows = [(0, prose(chance, 200)), (1, insulting(chance, 200))]
    assert collect_sorted_rows(
        drop_toxic(create_documents_df(spark, rows), small_sample_model), "doc_id"
    ) == [(0,)]


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_predicts_non_toxic_when_training_data_is_missing_a_class(spark, labels):
    docs_df = create_documents_df(spark, [(1, "one text"), (2, "another"), (3, None)])
    fallback_model = train_toxicity_model(docs_df, table(spark, LABEL_SCHEMA, labels))
    ((score,),) = set(
        collect_sorted_rows(score_toxicity(docs_df, fallback_model), "score")
    )
    assert score < 0.5
    assert (
        score_toxicity(create_documents_df(spark, []), fallback_model).collect() == []
    )


def test_meets_precision_and_recall_thresholds_on_held_out_labels(spark):
    input_dir = data_dir("sf0.1")
    metrics = fetch_sql_row(
        """
        SELECT avg(toxic) FILTER (predicted = 1) AS precision,
               avg(predicted) FILTER (toxic = 1) AS recall
        FROM scores JOIN labels USING (doc_id) WHERE held_out
        """,
        input_dir,
        scores=queries.toxicity_scores(spark, input_dir),
    )
    assert metrics["precision"] >= 0.95 and metrics["recall"] >= 0.9
