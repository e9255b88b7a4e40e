"""Preparing text for language-model training.

Every module holds one operator over a table of documents (or pages, or
vectors) and a ``*_job(spark, data_dir)`` entry point that applies it to the
whole table.  Nothing outside this package imports it.

Rules shared by all operators:

* Input columns are picked by name and renamed first, so further columns of
  the input, whatever they are called, never clash with an operator's own.
* A word is a maximal run of characters other than space and U+0009-U+000D.
* A null text counts as an empty one.
"""
