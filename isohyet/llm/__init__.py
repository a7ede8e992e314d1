"""Web text preprocessing for language-model training: filtering, deduplication, archiving and sequence packing.

The operators take DataFrames and columns; :mod:`isohyet.llm.jobs` applies them to stored tables.
Nothing else in the library depends on this subpackage.
"""
