"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text` column. Operators that compute metrics
return `doc_id` plus their output columns and ignore all others. Operators that filter, transform or
upsample documents return exactly their input columns. In both cases, input column names cannot
cause collisions.

Nothing else in the library imports this package.
"""
