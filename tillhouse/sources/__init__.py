"""Readers for the shop's raw exports."""
