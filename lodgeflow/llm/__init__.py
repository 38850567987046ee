"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface; ``queries`` applies them to a
folder of tables. Nothing else in the library depends on this package.
"""
