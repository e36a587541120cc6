"""DataFrame -> DataFrame operators of each layer and report."""
