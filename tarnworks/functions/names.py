"""Consistent column name normalisation for both schemas and headers stored as data."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnworks.functions.columns import ColumnOrName

# Word boundaries in camelCase ('homeRoute', 'Track2Url') and after an acronym ('GPSTrack').
WORD_START_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"
SPACES_PATTERN = " +"


def snake_case(name: str) -> str:
    """Convert a name such as 'Route ID' or 'routeID' to 'route_id'.

    Space-separated names are not split on case changes.
    """
    name = name.strip(" ")
    boundary_pattern = SPACES_PATTERN if " " in name else WORD_START_PATTERN
    return re.sub(boundary_pattern, "_", name).replace("-", "_").lower()


def all_caps(name: str) -> str:
    """Convert a name such as 'Route ID' or 'routeID' to 'ROUTE_ID'."""
    return snake_case(name).upper()


def snake_case_column(name: ColumnOrName) -> Column:
    """Apply the `snake_case` conversion to the values of a column."""
    name = F.trim(name)
    from_spaces = F.regexp_replace(name, SPACES_PATTERN, "_")
    from_camel_case = F.regexp_replace(name, WORD_START_PATTERN, "_")
    return F.lower(
        F.translate(
            F.when(name.contains(" "), from_spaces).otherwise(from_camel_case), "-", "_"
        )
    )
