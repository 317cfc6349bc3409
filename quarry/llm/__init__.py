"""Preparing text corpora for language-model training: one module per job, and :mod:`quarry.llm.queries`."""
