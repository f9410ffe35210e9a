"""Operators that prepare text for language-model training.

Each module holds one operator as a column function or a DataFrame function;
``jobs`` applies them to the stored tables of a folder.
"""
