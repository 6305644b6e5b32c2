"""Operators that prepare text, embeddings and conversations for training language models."""
