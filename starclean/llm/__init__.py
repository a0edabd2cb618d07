"""Text corpus preprocessing for language model training. Nothing else in starclean depends on this package.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise,
they preserve all input rows and columns and add their output columns, overwriting any input column of the
same name. Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
"""
