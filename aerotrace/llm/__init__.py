"""Preparing large text collections for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (``doc_id``, ``text``, ``lang``,
``source``, any further columns) and the named job that applies it to a folder of tables:
quality filtering, near-duplicate classes, passage and line deduplication, benchmark
decontamination, source mixing, sharding, toxicity scores, license scans, token files,
collocations, SentencePiece ids and vector codes (from ``embeddings``: ``vec_id``, ``embedding``).
"""
