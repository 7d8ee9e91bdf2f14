"""Training history for updating models that need all previous data, such as medians and trees."""

from collections.abc import Callable
from dataclasses import dataclass, field

from tallygrove.sources.snapshots import StoredTable
from tallygrove.validation import require


@dataclass(frozen=True)
class FitHistory:
    """The ``stored`` chunk summaries, or a ``summarise`` callback for the input of a batch fit.

    The input of ``fit`` is summarised lazily to avoid copying it for models that are never
    updated. ``save_model`` materialises the summary on request.
    """

    stored: StoredTable | None = None
    summarise: Callable[[], StoredTable] | None = field(
        default=None, repr=False, metadata={"saved": False}
    )

    def table(self) -> StoredTable:
        """Return the summaries of all previous chunks."""
        has_history = self.stored is not None or self.summarise is not None
        require(
            has_history,
            "this model has no history; save it with_history=True to update it later",
        )
        return self.stored or self.summarise()
