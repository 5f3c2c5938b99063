"""Preparation of text, URL and vector data for training language models:
near-duplicate detection, tokenisation, language-model scoring, benchmark
decontamination, quality, toxicity and URL filters, boilerplate removal,
licence detection and exact vector search."""
