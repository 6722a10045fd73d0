"""Operators that prepare text and vectors as model training data.

Nothing else in the library imports this subpackage.
"""
