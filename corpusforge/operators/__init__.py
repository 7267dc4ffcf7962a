"""DataFrame-to-DataFrame steps of the corpus build."""
