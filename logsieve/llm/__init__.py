"""Operators that prepare text for training language models.

Each module holds one operator as a function from DataFrame to DataFrame;
``queries`` applies them, with production parameters, to the tables of a
folder.  Nothing else in the library imports this package.
"""
