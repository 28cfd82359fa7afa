"""Prepare a corpus of documents and embeddings for training language models.

Text operators read the columns `doc_id` (integer) and `text`; vector operators read `vec_id` and
`embedding`. Operators that add columns overwrite existing columns with the same name. All other
operators ignore extra columns. Empty input always produces empty output.

The rest of the library does not depend on this package.
"""
