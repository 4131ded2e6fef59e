"""Operators that turn raw pages and documents into clean language-model training text."""
