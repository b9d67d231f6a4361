"""Operators that turn crawled pages and documents into training data for language models.

All operators follow the same conventions. Null text is treated as empty, and input text is never truncated.
Each input row is a separate document, even if its id is null or duplicated. Empty input produces an empty
result with the usual schema. Each operator documents whether unused columns are passed through or dropped,
and an output column overwrites any input column of the same name.
"""
