"""Queries over the raw export files delivered by publishers."""
