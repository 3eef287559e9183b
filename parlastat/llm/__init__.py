"""Preparing text corpora for language-model training, as Spark jobs.

Cleaning, deduplication, sampling, tokenisation, packing and sharding of
document tables. Nothing else in parlastat imports this subpackage.
"""
