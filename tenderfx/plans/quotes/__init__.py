"""Queries over the quote log and the wide-format quote downloads."""
