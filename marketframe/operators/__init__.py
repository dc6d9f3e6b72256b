"""DataFrame-to-DataFrame building blocks, usable with ``DataFrame.transform``."""
