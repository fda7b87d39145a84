"""Build, load, update and validate the star schema.

String comparisons in the warehouse behave like a case-insensitive collation: see ``functions.text.fold``.
Record ids are the exception and must match exactly.
"""
