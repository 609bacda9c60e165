"""Operators that turn raw documents and pages into language-model training data.

Nothing else in the library imports this subpackage. Operators take and
return DataFrames; ``queries`` applies each of them to a folder of tables.
"""
