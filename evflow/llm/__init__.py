"""Corpus preparation for language-model training: quality rules and
classifiers, deduplication, language labels, chat rendering, token counts,
source mixing, fingerprints and byte-level tokenization, each as Spark jobs
over a table of documents."""
