"""Preparing text corpora for language-model training: cleaning, scoring,
deduplicating, mixing, packing, sharding and searching, each as Spark jobs."""
