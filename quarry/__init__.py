"""quarry: relational analytics for a marketplace and a film catalog, on Spark.

Every analysis is a plain function from a ``Tables`` handle (plus parameters)
to a lazy DataFrame.  Nothing is collected to the driver: the caller decides
whether to show, write or count the result.
"""

from quarry.sources.tables import Tables

__all__ = ["Tables"]
