"""Dataset-agnostic DataFrame transformations, designed for ``DataFrame.transform``."""
