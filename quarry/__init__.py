"""quarry: PySpark jobs for market quotes, film ratings, game catalogs,
tweet feeds and forum-post mention extraction.

Every job is a declarative DataFrame plan over Parquet or raw text inputs;
Catalyst and adaptive execution choose the physical strategy.  See README.md.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
