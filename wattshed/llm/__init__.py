"""Text preprocessing for language model training: extraction, filtering, deduplication, scoring and tokenisation.

Operators read only their documented columns, usually ``doc_id`` and ``text``, so other columns may have any name.
Null text is treated as an empty string, text is never truncated, and empty input produces empty output.
"""
