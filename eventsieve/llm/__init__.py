"""Preparing text corpora for language-model training: cleaning, deduplication,
mixing and tokenizing, each as a Spark job over whole tables."""
