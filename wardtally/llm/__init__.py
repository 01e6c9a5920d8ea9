"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package.

A *documents* DataFrame has ``doc_id`` and ``text`` columns. Unless an operator states otherwise,
null text is treated as empty, null and duplicate ids are passed through, extra columns are ignored
regardless of their names, and empty input produces empty output.
"""
