"""Readers of landed pages, archives, listing pages and code-list files, and table writers."""
