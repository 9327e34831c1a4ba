"""Operators that prepare document collections for language-model training.

Each module holds one operator with its own interface, and the function that
applies it to the tables of a folder. Nothing outside this package imports it.
"""
