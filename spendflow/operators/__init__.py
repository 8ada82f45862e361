"""DataFrame-to-DataFrame operators of the bill pipeline and its reports."""
