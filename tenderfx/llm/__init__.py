"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- It returns one row per input row, with its result columns appended. An input column with the same
  name as a result column is overwritten; all other columns pass through unchanged.
- Null text is treated as empty, and an empty input produces an empty result. Texts are never
  truncated, so memory use is proportional to the longest text.
- Every row is a separate document, so repeated rows count as duplicates. Documents are ordered by
  id, nulls last; ties are broken in an arbitrary but deterministic order.
"""
