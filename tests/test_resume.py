"""Test resuming interrupted training from its journal."""

import pytest

from modelyard.operators.partial_sums import Examples
from modelyard.plans.images import classifier
from modelyard.sources.journal import Journal
from tests.support import to_pandas

METRIC_COLUMNS = [
    "epoch",
    "n_train",
    "n_valid",
    "train_loss",
    "valid_loss",
    "valid_accuracy",
]


def test_journal_append_is_atomic_and_rejects_duplicate_steps(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    # Simulate a partial file left by a writer that was killed mid-write.
    (tmp_path / "_draft").write_bytes(b"PAR1")
    assert journal.read() is None
    journal.append(1, {"loss": 0.5}, "loss double")
    with pytest.raises(FileExistsError):
        journal.append(1, {"loss": 0.7}, "loss double")
    assert journal.read().collect() == [(0.5,)]


def test_run_resumed_after_two_failures_matches_uninterrupted_run(
    spark, tiny_dir, odd_dir, store, monkeypatch
):
    expected = to_pandas(
        classifier.train_image_classifier(spark, tiny_dir, store.root, epochs=8, seed=5)
    )
    run_store = store.child("run-2")
    original_total = Examples.total
    passes = []

    def flaky_total(*args):
        passes.append(None)
        if len(passes) in (6, 10):
            raise ConnectionError
        return original_total(*args)

    monkeypatch.setattr(Examples, "total", flaky_total)
    with pytest.raises(ConnectionError):
        classifier.train_image_classifier(spark, tiny_dir, store.root, epochs=8, seed=5)
    assert classifier.read_progress(run_store).count() == 3 and not run_store.has(
        "model"
    )
    with pytest.raises(ValueError, match="changed"):
        classifier.resume_image_training(spark, odd_dir, store.root, epochs=8)
    with pytest.raises(ConnectionError):
        classifier.resume_image_training(spark, tiny_dir, store.root, epochs=8)
    resumed = classifier.resume_image_training(
        spark, tiny_dir, store.root, run=2, epochs=8
    )

    resumed = to_pandas(resumed, "epoch")
    assert resumed.attempt.tolist() == [1, 1, 1, 2, 2, 3, 3, 3]
    assert resumed[METRIC_COLUMNS].equals(expected[METRIC_COLUMNS])
    # One initial pass plus one per epoch, one extra pass per attempt, and the two failed passes.
    assert len(passes) == 9 + 3 + 2
    assert (
        run_store.read_table("model").first() == store.read_table("run-1/model").first()
    )
    best = run_store.read_table("best_model").first()
    assert best == store.read_table("run-1/best_model").first()
    assert (
        [best.epoch]
        == [*resumed.epoch[resumed.is_best]]
        == [resumed.valid_loss.idxmin() + 1]
    )


def test_resume_requires_existing_run_but_allows_empty_input(spark, empty_dir, store):
    with pytest.raises(FileNotFoundError):
        classifier.resume_image_training(spark, empty_dir, store.root)
    classifier.train_image_classifier(spark, empty_dir, store.root, epochs=2)
    assert (
        classifier.resume_image_training(spark, empty_dir, store.root).collect() == []
    )
