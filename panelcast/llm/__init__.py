"""Text corpus preparation for language model training: filtering, deduplication and encoding.

Operators take and return DataFrames; ``jobs`` runs each one on a directory of tables. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces its own result, including duplicate rows and null or duplicate ids.
- Empty input produces an empty result with the usual schema.
- Other input columns pass through, but an output column overwrites one with the same name.

Nothing else in the library imports this package.
"""
