"""Corpus preparation for language-model training: each module holds one operator and its query."""
