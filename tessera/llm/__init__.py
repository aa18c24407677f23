"""Preparation of training text for language models.

Each module holds one operator: duplicate search and removal (``exact_dedup``, ``ngram_join``,
``line_dedup``, ``vector_dedup``), vector search (``neighbours``), text classifiers (``quality``,
``toxicity``), tokens (``token_counts``, ``packing``, ``alignment``), the order and place of documents
(``mixing``, ``sharding``), and a manifest that proves what a dataset holds (``manifest``). Documents are rows of ``doc_id`` and ``text``; operators carry or ignore any
other column.
"""
