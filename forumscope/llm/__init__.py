"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``, and ignore any other columns.
The rest of the library does not depend on this package.
"""
