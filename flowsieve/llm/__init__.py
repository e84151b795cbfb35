"""Prepare text corpora for language model training. The rest of the library does not depend on this.

``quality``       document quality scoring with a factorisation machine
``exact_dedup``   sort-based exact deduplication
``minhash``       near-duplicate detection with an inverted index of MinHash signatures
``range_join``    exact similarity join on embeddings
``reputation``    URL filtering by rules and host reputation
``personal_data`` PII detection for addresses and numbers, extended with learned contexts
``bpe``           byte-level BPE encoding, incremental re-encoding and decoding
``lengths``       token totals, quantiles and truncation loss for every context limit
``mixing``        source mixing to target weights in fixed-length blocks
``sharding``      balanced shard assignment on a consistent-hash ring
``queries``       each operator applied to a directory of the standard tables
``cli``           command-line interface for those queries

``frames``, ``skew``, ``components`` and ``texts`` contain utilities shared by the operators.
"""
