"""Preparation of text corpora for language-model training: quality,
duplicates, leaks of benchmarks, licences, secrets, URLs, packing, shards."""
