"""Operators for preparing text and embeddings as language model training data.

The rest of the library does not depend on this package. Its operators follow these conventions:

- NULL text is treated as an empty string, and each text is processed as a unit. Task memory
  scales with the longest text, never with the size of a source or a group of duplicates.
- Output columns overwrite input columns with the same name. All other columns pass through
  unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
- ``spark.sql.execution.arrow.maxBytesPerBatch`` is set to 4 MiB unless the session already sets it.
"""
