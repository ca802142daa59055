"""Prepare text for language model training: archive, filter, deduplicate, tokenize and pack.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, even if its ID is null or duplicated.
- Other columns are passed through. A result column replaces any input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
