"""Reading the marketplace and film-catalog tables with declared schemas."""

from quarry.sources.schemas import KEYS, SCHEMAS
from quarry.sources.tables import Tables, check_schema

__all__ = ["KEYS", "SCHEMAS", "Tables", "check_schema"]
