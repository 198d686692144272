"""Operators that turn a raw text corpus into training data: filtering, deduplication, packing.

Each module holds one operator with a general DataFrame interface; ``queries`` applies them to
the tables of a folder. Nothing outside this subpackage depends on it.
"""
