"""Operators that prepare a text corpus for training language models. Nothing else in Tillhouse depends on them."""
