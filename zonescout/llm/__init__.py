"""Text corpus preparation for language model training.

- Filtering: ``quality``, ``toxicity``, ``language`` and ``secret_scan``.
- Deduplication: ``jaccard`` for whole documents, ``substrings`` for passages, ``winnowing`` for
  fingerprints, and ``forest`` for nearest-neighbour search over embeddings.
- Dataset mixing and tokenization: ``mixing`` and ``bpe``.

``jobs`` runs each of them on a folder of tables. Nothing else in the library uses this package.
"""
