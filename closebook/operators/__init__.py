"""DataFrame-to-DataFrame operators. They compose with ``DataFrame.transform``."""
