"""Text corpus preparation for language model training.

Each operator is a module of DataFrame functions; :mod:`mortise.llm.jobs` applies them to the
tables in an input directory. Nothing else in the library depends on this package.
"""
