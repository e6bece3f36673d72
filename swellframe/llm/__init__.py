"""Operators that turn a text corpus into training data for language models.

They build on the general helpers of the library; nothing else in the library depends on them.
"""
