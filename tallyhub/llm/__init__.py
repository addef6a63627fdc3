"""Operators that turn raw documents and pages into language-model training data.

Each module holds one operator with a general interface and one ``*_job``
function that applies it, with production parameters, to the tables under a
folder. Nothing outside this package depends on it.
"""
