"""Operators that turn raw text into training data for language models. The rest of the library does not use them."""
