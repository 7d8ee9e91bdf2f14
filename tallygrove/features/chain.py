"""Pipelines of named steps, each fitted on the output of the previous step."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame

from tallygrove.features.stages import FittedStep, IncrementalStep, Step
from tallygrove.validation import require


def _fit_step(step: Estimator | Transformer, df: DataFrame) -> Transformer:
    model = step.fit(df) if isinstance(step, Estimator) else step
    if not isinstance(model, Transformer):
        raise TypeError(
            f"fitting {type(step).__name__} must give a Transformer, got {model!r}"
        )
    return model


@dataclass(eq=False)
class Chain(Step):
    """A pipeline of ``(name, step)`` pairs. A step is any Spark ML estimator or transformer."""

    steps: Sequence[tuple[str, Estimator | Transformer]]

    def __post_init__(self):
        super().__post_init__()
        names = [name for name, _ in self.steps]
        require(bool(names), "a chain needs at least one step")
        require(all(names), "every step needs a name")
        require(len(set(names)) == len(names), f"step names must differ, got {names}")
        for name, step in self.steps:
            if not isinstance(step, Estimator | Transformer):
                raise TypeError(
                    f"the step {name!r} can neither be fitted nor transform"
                )

    def __getitem__(self, name: str) -> Estimator | Transformer:
        return dict(self.steps)[name]

    def _fit_in_turn(
        self, df: DataFrame, fit_fn: Callable[..., Transformer]
    ) -> "ChainModel":
        fitted_steps = []
        for name, step in self.steps:
            if fitted_steps:
                df = fitted_steps[-1][1].transform(df)
            fitted_steps.append((name, fit_fn(name, step, df)))
        return ChainModel(fitted_steps)

    def _fit(self, df: DataFrame) -> "ChainModel":
        return self._fit_in_turn(df, lambda _, step, df: _fit_step(step, df))

    def partial_fit(
        self, df: DataFrame, model: "ChainModel | None" = None
    ) -> "ChainModel":
        """Update each step with a new chunk, transformed by the already updated upstream steps.

        A step that does not support incremental fitting is refitted on this chunk only.
        """

        def update_step(
            name: str, step: Estimator | Transformer, df: DataFrame
        ) -> Transformer:
            if isinstance(step, IncrementalStep):
                return step.partial_fit(df, model and model[name])
            return _fit_step(step, df)

        return self._fit_in_turn(df, update_step)


@dataclass(eq=False)
class ChainModel(FittedStep):
    """A fitted ``Chain``. Steps are accessible by name, e.g. ``model["scale"]``."""

    steps: Sequence[tuple[str, Transformer]] = ()

    def __getitem__(self, name: str) -> Transformer:
        return dict(self.steps)[name]

    @property
    def widens(self) -> bool:
        return bool(self.split_at_widening()[1].steps)

    def split_at_widening(self) -> tuple["ChainModel", "ChainModel"]:
        """Split the chain just before the first step that can gain output features."""
        widening_indices = (
            i
            for i, (_, step) in enumerate(self.steps)
            if getattr(step, "widens", False)
        )
        split_index = next(widening_indices, len(self.steps))
        return ChainModel(self.steps[:split_index]), ChainModel(
            self.steps[split_index:]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        for _, step in self.steps:
            df = step.transform(df)
        return df

    def score(self, df: DataFrame) -> float | None:
        """Apply the preprocessing steps and return the accuracy of the final classifier step."""
        *preprocessing_steps, (_, classifier) = self.steps
        return classifier.score(ChainModel(preprocessing_steps).transform(df))
