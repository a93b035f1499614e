"""Analyse the structure, column lineage and defects of individual recorded plans.

Plans are small and independent, so each is analysed within a single row using array functions,
with no distributed iteration.
"""
