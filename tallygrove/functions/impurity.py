"""Gini impurity and entropy (in bits) of class counts. Both are 0 when no rows are labelled."""

from collections.abc import Sequence

from tallygrove.validation import require_choice

CRITERIA = ("gini", "entropy")


def class_impurity_term(count: str, total: str, criterion: str) -> str:
    """Compute one class's contribution to the impurity of ``total`` labelled rows."""
    require_choice("criterion", criterion, CRITERIA)
    prob = f"(({count}) / ({total}))"
    term = (
        f"{prob} * (1 - {prob})"
        if criterion == "gini"
        else f"0 - {prob} * log2({prob})"
    )
    return f"if({count} > 0, {term}, 0D)"


def impurity(counts: Sequence[str], total: str, criterion: str) -> str:
    """Compute the impurity of class counts that sum to ``total``."""
    return (
        "("
        + " + ".join(class_impurity_term(count, total, criterion) for count in counts)
        + ")"
    )


def array_total(counts: str) -> str:
    """Sum an array of counts."""
    return f"aggregate({counts}, 0L, (_total, _each) -> _total + _each)"


def array_impurity(counts: str, total: str, criterion: str) -> str:
    """Compute the impurity of an array of class counts that sum to ``total``."""
    term = class_impurity_term("_count", total, criterion)
    return f"aggregate({counts}, 0D, (_sum, _count) -> _sum + {term})"
