"""Base classes for steps, built-in and user-written alike.

They are ``pyspark.ml`` estimators and models, and work and are saved inside its pipelines.
Subclasses are dataclasses: their fields are their settings or their fitted state, which is all
that ``save_model`` needs to know. Fitting returns a new model and never changes an old one.
"""

from abc import abstractmethod

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from tallygrove.features.persistence import Saveable


class NotFittedError(RuntimeError):
    """Something was asked to transform or predict before it had learned anything."""


class Step(Estimator, Saveable):
    """A step that is fitted on a whole table. Implement ``_fit``."""

    def __post_init__(self):
        Estimator.__init__(self)

    def fit_transform(self, rows: DataFrame) -> DataFrame:
        """The rows as transformed by a fit on themselves."""
        return self.fit(rows).transform(rows)

    def transform(self, rows: DataFrame) -> DataFrame:
        raise NotFittedError(
            f"fit the {type(self).__name__} and transform with what fit returns"
        )


class IncrementalStep(Step):
    """A step that can also learn chunk by chunk. Implement ``summarise`` and ``absorb``."""

    @abstractmethod
    def summarise(self, rows: DataFrame) -> object:
        """Reduce a chunk to what the step needs of it, independently of all other chunks."""

    @abstractmethod
    def absorb(self, summary: object, model: Model | None) -> Model:
        """The model that knows a summarised chunk besides everything ``model`` knows."""

    def partial_fit(self, rows: DataFrame, model: Model | None = None) -> Model:
        """Learn one more chunk. The result equals a fit on all chunks so far."""
        return self.absorb(self.summarise(rows), model)

    def _fit(self, rows: DataFrame) -> Model:
        return self.partial_fit(rows)


class FittedStep(Model, Saveable):
    """A fitted step, or one that needs no fitting. Implement ``_transform``."""

    # Whether later chunks can add output features. A stream trainer then stores its history as
    # it was before this step, so that older rows get the newer features too.
    widens = False

    def __post_init__(self):
        Model.__init__(self)
