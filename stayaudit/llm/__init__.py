"""Operators that prepare text corpora for language-model training.

Each module holds one operator. Operators take a DataFrame and the names of
its id and text columns, read those columns only (so extra columns of any name
do no harm) and return the id with their results. ``queries`` applies each of
them to a folder of tables. Nothing else in the library imports this package.
"""
