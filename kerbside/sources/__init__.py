"""Readers for the landed feed tables and the live feeds."""
