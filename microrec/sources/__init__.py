"""Readers for raw microblog inputs and writers for stored tables and reports."""
