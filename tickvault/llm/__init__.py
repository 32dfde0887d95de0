"""Corpus preparation for language-model training, as Spark jobs.

Each module holds one operator over a table of documents, web pages or
benchmark items: language identification, quality scoring, personal-data spans,
near and exact copies, token attribution, token files, benchmark contamination,
sequence packing and page text extraction.  ``queries`` applies them to whole
exported tables.
"""
