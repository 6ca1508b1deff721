"""Operators that turn raw text into clean, sharded, tokenised training data."""
