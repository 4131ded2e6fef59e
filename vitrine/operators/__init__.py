"""Relational operators over catalogue tables: lazy DataFrame -> DataFrame."""
