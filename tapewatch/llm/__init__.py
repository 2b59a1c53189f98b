"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Each docstring
describes how nulls, duplicate rows and extra columns are handled. Null text is always treated as
empty, and an empty input produces an empty result. `queries` binds the operators to a data
directory. Nothing else in the library depends on this package.
"""
