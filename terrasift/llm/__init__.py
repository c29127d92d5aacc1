"""Preparing text corpora for language-model training, as Spark jobs over a table of
documents. Nothing else in the library depends on this package."""
