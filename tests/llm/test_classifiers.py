"""Holdout accuracy tests for the three classifiers. Abusive texts are synthetic test data."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, when

from smogmill.llm import queries
from smogmill.llm.language import fit_language_identifier
from smogmill.llm.learning.calibration import fit_temperature, log_softmax
from smogmill.llm.learning.factorization import (
    FactorizationMachine,
    FactorizationTrainer,
)
from smogmill.llm.learning.features import Features
from smogmill.llm.learning.ftrl import Ftrl
from smogmill.llm.learning.labels import with_labels
from smogmill.llm.learning.shards import SampleLimit, ShardedDataset
from smogmill.llm.learning.svm import DualCoordinateDescent
from smogmill.llm.tables import DOCUMENTS, LABELS
from smogmill.llm.toxicity import fit_toxicity_classifier
from tests.checks import get_physical_plan
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    generate_random_text,
    read_rows,
)

ALPHABETS = {"aa": "abcdefgh", "bb": "defghijk", "cc": "αβγδεζ"}


def in_fold(doc_id: int, fold: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def held_out(report, data_dir: str, label_column: str) -> tuple[np.ndarray, np.ndarray]:
    labels = {row["doc_id"]: row[label_column] for row in read_rows(data_dir, "labels")}
    rows = collect_by_doc_id(report, "doc_id", "held_out", "score", "predicted")
    assert all(
        is_holdout == in_fold(doc_id, 0, 5) and 0 <= score <= 1
        for doc_id, is_holdout, score, _ in rows
    )
    holdout_pairs = [
        (labels[doc_id], pred)
        for doc_id, is_holdout, _, pred in rows
        if is_holdout and doc_id in labels
    ]
    return np.array(holdout_pairs).T


def three_languages(spark):
    rng, langs = random.Random(0), [*ALPHABETS] * 100
    return make_documents_df(
        spark,
        [generate_random_text(rng, 20, ALPHABETS[lang]) for lang in langs],
        lang=langs,
    )


def test_language_identifier_holdout_accuracy_and_calibration(spark, small_corpus):
    predictions = queries.document_languages(spark, small_corpus)
    report = collect_by_doc_id(predictions, "held_out", "lang_pred", "score")
    docs = read_rows(small_corpus, "documents")
    assert [is_holdout for is_holdout, _, _ in report] == [
        in_fold(doc["doc_id"], 1, 3) for doc in docs
    ]
    outcomes = [
        (pred == doc["lang"], score)
        for doc, (is_holdout, pred, score) in zip(docs, report)
        if is_holdout
    ]
    accuracy, confidence = np.mean(outcomes, axis=0)
    assert accuracy > 0.98
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_language_identifier_uses_full_text_and_requires_letters(spark):
    rng = random.Random(1)
    model = fit_language_identifier(
        three_languages(spark), limit=SampleLimit(10_000, 3)
    )
    mixed_text = f"{generate_random_text(rng, 300, ALPHABETS['aa'])} {generate_random_text(rng, 30_000, ALPHABETS['bb'])}"
    docs = make_documents_df(spark, [mixed_text, "ΑΒΓΔ ΕΖΑΒ", None, "", "12 !? 😀"])
    assert collect_by_doc_id(model.predict(docs), "lang_pred") == [
        "bb",
        "cc",
        "und",
        "und",
        "und",
    ]
    assert collect_by_doc_id(model.keep_identified(docs), "doc_id") == [0, 1]


def test_l1_regularized_weights_are_sparse_and_independent_of_partitioning(spark):
    docs = three_languages(spark)
    limit = SampleLimit(10_000, 3)
    dense, sparse, repartitioned = (
        fit_language_identifier(
            df, optimizer=Ftrl(l1=l1, passes=1), limit=limit
        ).weights
        for df, l1 in [(docs, 0), (docs, 0.2), (docs.repartition(5), 0.2)]
    )
    assert 0 < np.count_nonzero(sparse) < np.count_nonzero(dense) / 2
    assert np.array_equal(sparse, repartitioned)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3))
    labels = rng.multinomial(1, np.exp(log_softmax(logits))).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.1)


@pytest.mark.parametrize("shard_bytes", [10_000, 150])
def test_svm_finds_max_margin_regardless_of_shard_count(spark, shard_bytes):
    def parse_coordinates(texts) -> Features:
        points = np.array([text.split() for text in texts.to_pylist()], np.float32)
        offsets = 2 * np.arange(len(points) + 1)
        return Features(np.tile([0, 1], len(points)), points.ravel(), offsets)

    # The classes lie at x >= 2 and x <= -2, so the maximum-margin weights are 0.5 and 0.
    points = [(x, y) for x in (-4, -3, -2, 2, 3, 4) for y in np.arange(-1, 1.25, 0.25)]
    labels = [int(x > 0) for x, _ in points]
    examples = make_documents_df(spark, [f"{x} {y}" for x, y in points], label=labels)
    shards = ShardedDataset(examples, parse_coordinates, SampleLimit(shard_bytes))
    optimizer = DualCoordinateDescent(tolerance=0.01, max_exchanges=25, local_passes=20)
    weights = optimizer.fit(shards, 2)
    assert weights == pytest.approx([0.5, 0], abs=0.02)


def test_training_sample_respects_size_limit(spark):
    def make_empty_features(texts) -> Features:
        return Features(
            np.zeros(0, int), np.zeros(0, np.float32), np.zeros(len(texts) + 1, int)
        )

    examples = make_documents_df(
        spark, [f"{n:09}" for n in range(20_000)], label=[1] * 20_000
    )
    shards = ShardedDataset(examples, make_empty_features, SampleLimit(5000, 4))
    sizes = shards.train(lambda _, shard: len(shard.labels), None)
    assert sizes == pytest.approx([500] * 4, rel=0.2)


def test_label_join_respects_max_labels_and_avoids_shuffle(spark, as_on_a_cluster):
    docs = make_documents_df(spark, ["a"] * 100, toxic=["stale"] * 100)
    labelled = with_labels(
        docs, docs.select("doc_id", lit(1).alias("toxic")), max_labels=30
    )
    assert collect_by_doc_id(labelled, "toxic") == [1] * 30
    assert "hashpartitioning" not in get_physical_plan(labelled)


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    interactions = (
        factors[0] @ factors[2] + factors[0] @ factors[3] + factors[2] @ factors[3]
    )
    features = Features(np.array([0, 2, 3]), np.ones(3), np.array([0, 0, 3]))
    expected = [0.5, 0.5 + weights[[0, 2, 3]].sum() + interactions / np.sqrt(3)]
    assert FactorizationMachine(0.5, weights, factors).log_odds(
        features
    ) == pytest.approx(expected)


def test_learns_term_interactions_when_single_terms_are_uninformative(spark):
    # Each word is harmless for one subject but an insult for the other.
    rng, texts, labels = random.Random(0), [], []
    filler = generate_random_text(rng, 200).split()
    for _ in range(2000):
        word_index = rng.randrange(2)
        subject_index = rng.randrange(2)
        word = ["vermin", "edible"][word_index]
        subject = ["neighbours", "rats"][subject_index]
        tokens = [word, *rng.sample(filler, 12), subject]
        texts.append(" ".join(tokens))
        labels.append(int(word_index == subject_index))
    docs = make_documents_df(spark, texts, toxic=labels)

    def evaluate_accuracy(rank: int) -> float:
        trainer = FactorizationTrainer(rank=rank)
        limit = SampleLimit(100_000)
        model = fit_toxicity_classifier(
            docs.where("doc_id < 1600"), trainer=trainer, limit=limit
        )
        scores = collect_by_doc_id(model.score(docs.where("doc_id >= 1600")), "score")
        return np.mean((np.array(scores) >= 0.5) == labels[1600:])

    assert evaluate_accuracy(rank=0) < 0.6
    assert evaluate_accuracy(rank=4) > 0.98


def test_toxicity_classifier_holdout_precision_and_recall(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    y_true, y_pred = held_out(
        queries.toxicity_scores(spark, data_dir), data_dir, "toxic"
    )
    assert y_true[y_pred == 1].mean() > 0.95
    assert y_pred[y_true == 1].mean() > 0.85


def test_quality_classifier_holdout_recall_and_false_positive_rate(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    y_true, y_pred = held_out(
        queries.quality_scores(spark, data_dir), data_dir, "quality"
    )
    assert y_pred[y_true == 1].mean() > 0.995
    assert y_pred[y_true == 0].mean() < 0.05


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.toxicity_scores, queries.quality_scores],
)
def test_holdout_labels_do_not_affect_scores(spark, sample_data, tmp_path, query):
    data_dir = str(sample_data / "sf0.001")
    checksum = crc32(col("doc_id").cast("string"))
    is_holdout = (checksum % 5 == 0).cast("int")
    flipped_labels = {
        name: F.abs(col(name) - is_holdout) for name in ("quality", "toxic")
    }
    masked_lang = when(checksum % 3 == 1, "xx").otherwise(col("lang"))
    LABELS.read(spark, data_dir).withColumns(flipped_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = DOCUMENTS.read(spark, data_dir).withColumn("lang", masked_lang)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == collect_by_doc_id(
        query(spark, data_dir), "score"
    )
