"""Text corpus preparation for language model training: scoring, filtering, deduplication, sharding and packing.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.

All operators handle edge cases consistently. Each text is processed in full by a single task, so task memory grows
with text length. Rows with nulls and duplicate rows are preserved. An empty corpus produces an empty result with the
usual schema. Extra columns are ignored regardless of name and do not appear in the output.
"""
