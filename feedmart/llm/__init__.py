"""Preparing text corpora for language-model training.

Each module holds one operation on whole tables: chat formatting, near-duplicate
vectors, repeated lines, document quality, SimHash near-duplicates, token counts under
edits, corpus rules, sequence packing, source mixing and surrogates for personal data.
``queries`` applies them to a folder of input tables.
"""
