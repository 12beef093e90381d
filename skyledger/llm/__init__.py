"""Text preprocessing for language model training: scoring, filtering, deduplication, formatting and packing.

Operators take DataFrames with `doc_id` and `text` columns. Unless documented otherwise, they handle edge cases alike:

- Null text is treated as an empty string, and text is never truncated.
- Each row is a separate document. Duplicate rows and rows with a shared or null id each get their own result.
- Columns that an operator does not reference are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
