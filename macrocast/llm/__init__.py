"""Preparation of language-model training data: cleaning, de-duplication, tokenisation and storage of documents."""
