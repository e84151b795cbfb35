"""Save and load detector models, with feature order, scaler and classifier in one folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from flowsieve import files
from flowsieve.operators.models import is_trained


class IncompleteModelError(ValueError):
    """A saved model is missing artifacts required for scoring."""


class UntrainedModelError(ValueError):
    """A model was fitted on an empty dataset and would classify every flow as normal."""


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing model at ``path``."""
    files.claim_output_path(SparkSession.active(), path)
    model.write().overwrite().save(path)


def load_model(
    spark: SparkSession, path: str, allow_untrained: bool = False
) -> PipelineModel:
    """Load a model from its self-contained folder.

    Reject models with missing fitted data, and untrained models unless ``allow_untrained`` is set.
    """
    n_stages = files.count_glob_matches(spark, path, "stages/*/metadata")
    n_fitted_stages = files.count_glob_matches(spark, path, "stages/*/data")
    # The assembler is the only stage with metadata but no fitted data.
    if n_stages < 2 or n_fitted_stages != n_stages - 1:
        raise IncompleteModelError(
            f"{path} does not hold a whole detector: fitted data is missing"
        )
    model = PipelineModel.load(path)
    if not (allow_untrained or is_trained(model)):
        raise UntrainedModelError(f"the detector in {path} was fitted on no rows")
    return model


def has_trained_model(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a complete, trained model."""
    try:
        load_model(spark, path)
    except (IncompleteModelError, UntrainedModelError):
        return False
    return True


class ModelVersions:
    """A versioned model store that allows publishing a new model while another is in use."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path

    def latest(self) -> int:
        """Return the latest published version (zero-based), or -1 if there is none."""
        return files.count_sequential_files(self._spark, self._note_path) - 1

    def note(self, version: int) -> str:
        """Return the note published with a version."""
        return files.read_text(self._spark, self._note_path(version))

    def load(self, version: int) -> PipelineModel:
        """Load a published model. The publisher is responsible for ensuring it is trained."""
        return load_model(self._spark, f"{self._path}/{version}", allow_untrained=True)

    def publish(self, model: PipelineModel, note: str) -> int:
        """Publish the next version, which becomes visible to readers only once fully written."""
        version = self.latest() + 1
        save_model(model, f"{self._path}/{version}")
        files.write_text_atomically(self._spark, self._note_path(version), note)
        return version

    def _note_path(self, version: int) -> str:
        return f"{self._path}/{version}.published"
