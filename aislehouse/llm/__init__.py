"""Operators that prepare a text corpus for training language models.

=================  ==========================================================
``pii``            personal-data spans: labelers vote, a classifier decides
``decontaminate``  benchmark passages found by spaced-seed hashes
``sharding``       reproducible shuffle into shards by a Feistel permutation
``wrappers``       main text of web pages by templates induced per host
``credentials``    secrets found by how badly a tokenizer compresses them
``near_dedup``     near-duplicate groups by a chosen-path similarity join
``repeats``        long repeated byte strings found by suffix sorting
``reputation``     page verdicts from empirical-Bayes host reputations
``quality``        quality rules kept as a ledger of failure bits
``mixing``         sampling towards target mixes by proportional fitting
``katz``           text probabilities under a backoff model of the corpus
``periodic``       stretches that repeat the same words, found by convolution
``transcripts``    cheapest repair of damaged conversations
``components``     connected components, shared by the operators above
``jobs``           one function per published query
=================  ==========================================================

Every operator takes and returns DataFrames.  It reads only the columns it
names, so other columns of the input, whatever they are called, do no harm.
"""
