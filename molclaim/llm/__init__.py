"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless an operator documents otherwise, a corpus has the columns ``doc_id`` and ``text``, null text is treated as
empty, every row gets its own result (including duplicates and rows with a null ID), and empty input produces
empty output. Other columns are passed through, but are overwritten if they share a name with an output column.
"""
