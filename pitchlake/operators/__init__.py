"""DataFrame-to-DataFrame operators and MLlib stages."""
