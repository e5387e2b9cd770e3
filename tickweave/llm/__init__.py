"""Operators that turn a raw text corpus into training data for language models.

=================  =====================================================================
``html_text``      Main text extraction using boosted trees over DOM nodes
``licenses``       License detection using an exact set-similarity join with templates
``quality``        Importance resampling of documents toward a target corpus
``toxicity``       Toxic passage detection using a bidirectional RNN with attention
``minhash``        Near-duplicate text detection using MinHash LSH and Bayesian checks
``vector_dedup``   Near-duplicate embedding detection using a pivot-permutation index
``search``         Exact BM25 top-k search using block-max WAND over a sharded index
``mixing``         Source mixing to target weights using weighted sampling
``token_files``    Binary token id files with Elias-Fano encoded document boundaries
``packing``        Packing into variable-length windows and balanced training steps
=================  =====================================================================

``jobs`` applies each operator to a folder of tables. Unless documented otherwise, operators read
the ``doc_id`` and ``text`` columns. Reports drop all other columns and filters pass them through
unchanged, regardless of their names. Nothing else in the library depends on this subpackage.
"""
