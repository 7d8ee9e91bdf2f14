"""Parse rendered conversations to verify the training text and loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallygrove.llm.chat import ChatTemplate
from tallygrove.llm.texts import CHUNK_ROWS, limit_arrow_batch_size, chunk_slices

_DIGEST_SCHEMA = (
    "n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING, "
    "formatted_chars BIGINT"
)


def _compute_digests(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars"], 0)
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in template.parse(part["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(
                part["formatted"][span["start"] : span["stop"]]
            )
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def audit_rendered_chats(rendered_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's turns and loss text.

    Turns are hashed as role and text, each followed by a newline. The loss text is the unescaped
    content of the loss spans. Hashing is order-dependent, so all parts of a long conversation are
    streamed through a single task, which holds only a few in memory at a time.
    """
    schema = StructType(
        [rendered_df.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[bounds]
            for batch in batches
            for bounds in chunk_slices(batch["formatted"])
        )
        parts = (part for chunk in chunks for part in chunk.to_pylist())
        conversations = groupby(parts, itemgetter("conv_id"))
        digests = (
            {"conv_id": key} | _compute_digests(group, template)
            for key, group in conversations
        )
        for rows in batched(digests, CHUNK_ROWS):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(rendered_df.sparkSession)
    multipart_df = rendered_df.where("NOT whole").repartition("conv_id")
    ordered_df = rendered_df.where("whole").union(
        multipart_df.sortWithinPartitions("conv_id", "part")
    )
    return ordered_df.mapInArrow(audit_partition, schema)
