"""Text corpus preparation for language-model training: extraction, filtering, deduplication and packing.

All operators follow these conventions; their docstrings describe any additional behaviour:

- They read only the columns they document, so other columns may have any name. Functions that filter or
  rewrite documents preserve the input schema.
- Most scan their input more than once and require deterministic rows and ordering, so pass a materialized table.
- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Texts are never truncated. A task processes about one megabyte at a time, or a single text if it is larger.
- Documents are ordered by ``doc_id``, nulls last. Rows with the same id but different text are distinct
  documents, ordered by a hash of the text. Rows with the same id and text get the same result.
"""
