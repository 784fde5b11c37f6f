"""Preparing text corpora for language-model training.

Each module is one operator over a documents table (``doc_id``, ``text`` and any
other columns): quality rules, line and document de-duplication, fingerprints,
toxicity and language-model scores, source mixing, packing, chat rendering and
fixed-length token files. ``queries`` applies each of them to a whole table.
"""
