"""Keeping answers current while catalogue rows stream in."""
