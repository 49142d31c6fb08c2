"""Operators and jobs that prepare text, conversations, pages and embeddings for language-model training."""
