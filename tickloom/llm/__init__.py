"""Preparing text corpora for language-model training.

One module per operator, each a ``DataFrame -> DataFrame`` function over a
table of documents (or vectors) plus a job ``(spark, root)`` that applies it
to the tables of a folder:

* ``exact_dedup``   groups of equal texts, found by length, prefix and digest
* ``token_counts``  token counts with a cache keyed by content digest
* ``byte_bpe``      byte-level BPE encoding and decoding
* ``jaccard_join``  groups of documents with similar word shingles
* ``mixing``        interleaving sources in proportion to target weights
* ``pii``           personal data spans
* ``line_dedup``    removal of lines that many documents repeat
* ``secrets``       credentials and random-looking strings
* ``vector_dedup``  groups of near-equal embedding vectors
* ``quality``       quality scores from document statistics
* ``nearest_vectors``    the nearest vectors of many queries, exact
* ``conversation_trie``  what conversations share with each other
* ``ranked_search``      the documents that match each item best

``staging``, ``slots``, ``components`` and ``boosting`` hold what several
operators share.  Nothing else in the library imports this package.
"""
