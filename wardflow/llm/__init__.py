"""Operators that turn a document table into language-model training data.

Each module holds one operator on a DataFrame of documents (``doc_id``,
``text``).  ``jobs`` applies them to the tables of a dataset folder.

  byte_bpe        byte-level BPE encoding and decoding
  language        language identification by clustered centroids
  quality         quality scores from hashed word n-grams
  toxicity        toxicity scores from a clause grammar
  fingerprints    scaled shingle sketches with containment estimates
  repeats         removal of passages that occurred before
  packing         fixed-size training sequences
  exact_copies    groups of identical texts
  near_copies     groups of near-identical texts
  token_files     token ids as Parquet files for selective reads
  spellings       frequent words grouped with their spelling variants

Two take a table of conversations (``conv_id``, ``turn``, ``role``, ``text``).

  prefix_trie     conversations that share their first turns
  chat            conversations as tokens with a loss mask
"""
