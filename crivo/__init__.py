"""Crivo transforms raw weather, clinic and salon exports into trusted tables and reports.

Package layers, from lowest to highest:

- ``functions``: column expressions, ``Column -> Column``.
- ``operators``: DataFrame transformations, ``DataFrame -> DataFrame``.
- ``sources``: readers, writers and persisted tables.
- ``plans``: batch jobs and analyses for each dataset.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
