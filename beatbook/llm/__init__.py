"""Prepare text, conversations and embeddings for language model training. See README.md in this folder."""
