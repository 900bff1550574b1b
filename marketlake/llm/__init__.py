"""Preparing text corpora for training language models.

Each module holds one operator as functions from DataFrames to DataFrames:
URL filtering, sharding, personal data, near-duplicates of embeddings and of
texts, token files, token counts, piece encoding, benchmark decontamination,
language identification, language model scores, ranked search and importance resampling. ``queries`` applies them to a folder of tables.
"""
