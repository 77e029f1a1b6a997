"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or web pages and the job that
applies it to a folder of tables: quality rules, boilerplate lines, repeated passages,
near-duplicates, benchmark passages, main text of web pages, address filters, token counts,
byte-level BPE and language-model scores.
"""
