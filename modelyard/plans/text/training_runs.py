"""Resumable training runs that can be interrupted at any point without corrupting the saved tagger.

Each run stores its `examples`, `plan` and per-epoch `progress` in a `run-<number>` subdirectory of
the tagger's store, so it can resume without the original input, even if that input has changed. The
published model records the vocabulary versions it was trained with, so new vocabularies written by
a later, incomplete run are never combined with the old weights.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.models.logistic import JOURNAL_SCHEMA
from modelyard.models.tagger import fit_tagger
from modelyard.operators.columns import create_small_table
from modelyard.plans.text.runs import CHECKPOINT_THRESHOLD
from modelyard.sources.journal import Journal
from modelyard.sources.store import Store

RUN_PREFIX = "run-"

# Tables needed to interpret a model's inputs and outputs. Each tagger uses a subset of them.
ARTIFACT_TABLES = (
    "tag_vocabulary",
    "tag_shares",
    "word_vocabulary",
    "word_vectors",
    "held_out",
)

_PLAN_SCHEMA = "key string, widths array<int>, companions map<string, string>"


def pin_to_latest_model(store: Store) -> Store:
    """Return the tagger's store pinned to its latest model and that model's artifact versions."""
    pinned_store = replace(store, pins=store.versions_of(["model"]))
    artifact_versions = (
        pinned_store.read_table("model").first().asDict().get("companions", {})
    )
    return replace(pinned_store, pins={**pinned_store.pins, **artifact_versions})


@dataclass(frozen=True)
class TrainingRun:
    """A training run, identified by `number` within the `tagger` store."""

    tagger: Store
    number: int

    @classmethod
    def begin(
        cls, store: Store, examples: DataFrame, key: str, widths: tuple[int, int] | None
    ) -> "TrainingRun":
        """Start a run by saving the `fit_tagger` inputs and the current artifact versions."""
        run = cls(store, max(store.numbers(RUN_PREFIX), default=0) + 1)
        plan = {
            "key": key,
            "widths": widths,
            "companions": store.versions_of(ARTIFACT_TABLES),
        }
        run._folder.write_table(
            "examples", examples.select(key, "features", "target", "held_out")
        )
        run._journal("plan").append(1, plan, _PLAN_SCHEMA)
        return run

    @classmethod
    def latest(cls, store: Store) -> "TrainingRun":
        """Return the most recent run whose examples and plan were saved."""
        for run_number in reversed(store.numbers(RUN_PREFIX)):
            if (run := cls(store, run_number))._journal("plan").read():
                return run
        raise FileNotFoundError(f"no training was begun in {store.root}")

    @property
    def _folder(self) -> Store:
        return self.tagger.child(f"{RUN_PREFIX}{self.number}")

    def _journal(self, name: str) -> Journal:
        return Journal(self.tagger.spark, f"{self._folder.root}/{name}")

    def finish(self, epochs: int) -> int:
        """Train up to `epochs`, publish `history` and `model`, and return the model's epoch."""
        plan = self._journal("plan").read().first()
        examples = self._folder.read_table("examples")
        model, history = fit_tagger(
            examples,
            plan.key,
            plan.widths,
            epochs,
            CHECKPOINT_THRESHOLD,
            self._journal("progress"),
        )
        versions = (F.lit(item) for entry in plan.companions.items() for item in entry)
        table = model.to_table(self.tagger.spark).withColumn(
            "companions", F.create_map(*versions)
        )
        self.tagger.write_tables(history=history, model=table)
        return model.epoch

    def progress(self) -> DataFrame:
        """Return the completed epochs, even if the run was interrupted."""
        completed_epochs = self._journal("progress").read()
        return completed_epochs or create_small_table(
            self.tagger.spark, [], JOURNAL_SCHEMA
        )
