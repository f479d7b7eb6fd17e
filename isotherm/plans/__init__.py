"""Batch jobs and queries, with one package per subject area.

In each package, ``queries`` computes the results directly from a directory of landed tables,
and ``sql/`` contains the equivalent reference SQL that the tests compare against.
"""
