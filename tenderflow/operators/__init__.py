"""DataFrame-to-DataFrame steps of the change-feed conversion."""
