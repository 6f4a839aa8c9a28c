"""Operators that turn a text corpus into training data for language models.

They read only `doc_id` and `text`, so other columns can have any name. Null text is treated as an empty string, and
texts are always processed in full. The rest of the library does not depend on this package.
"""
