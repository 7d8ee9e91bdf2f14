"""Storage layout and merge-on-read logic for keyed tables.

Each change appends either new rows or tombstones for a set of keys. Readers resolve each key to
the rows from its latest change.
"""

from pyspark.sql import DataFrame

from tallygrove.functions.expressions import over
from tallygrove.operators.frames import with_expressions

# Files are sorted by this hash of the key, so that a reader can skip the pages of other keys.
KEY_HASH = "_key_hash"

# Sequence number of the change that wrote the row. The column's metadata lists the key columns.
CHANGE = "_change"
REMOVED = "_removed"


def latest_changes(stored: DataFrame) -> DataFrame:
    """Return the rows from the latest change for each key, including tombstones."""
    window = over(stored.schema[CHANGE].metadata["keys"], [f"{CHANGE} DESC"])
    return (
        with_expressions(stored, _age=f"rank() {window}")
        .filter("_age = 1")
        .drop("_age")
    )


def resolve_current_rows(stored: DataFrame, n_parts: int) -> DataFrame:
    """Return the current rows of a table stored in ``n_parts`` parts, without internal columns."""
    if KEY_HASH not in stored.columns:
        return stored
    if CHANGE in stored.columns:
        stored = (latest_changes(stored) if n_parts > 1 else stored).filter(
            f"NOT {REMOVED}"
        )
    return stored.drop(KEY_HASH, CHANGE, REMOVED)
