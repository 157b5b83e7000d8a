"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and every text is processed in full.
- Offsets are zero-based code point indices, and end offsets are exclusive.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
