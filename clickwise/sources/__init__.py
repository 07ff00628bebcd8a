"""Readers: the raw tables, folders of text files and a user-defined parallel source."""
