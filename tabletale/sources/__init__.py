"""Readers: the database catalog and the rows of its relations."""
