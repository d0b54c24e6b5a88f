"""Preparing text for training language models: filters, deduplication,
tokenizers, redaction, extraction and scoring, each as a Spark job."""
