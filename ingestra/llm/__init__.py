"""Corpus preparation for language-model training: scoring, cleaning, de-duplication and tokenisation.

Each module holds one operator over a table of texts; :mod:`ingestra.llm.jobs`
applies them to the ``documents`` table of a folder.
"""
