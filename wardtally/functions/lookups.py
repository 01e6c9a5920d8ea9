"""Static lookups, such as the eligible status for each service."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

from wardtally.services import SERVICES


def map_lookup(key: str | Column, mapping: Mapping[str, str | list[str]]) -> Column:
    """Look up ``key`` in a constant ``mapping``, returning null if it is missing."""
    literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*literals), key)


def kept_status(service_col: str | Column = "service") -> Column:
    """Return the status that makes a row eligible for its service."""
    return map_lookup(
        service_col, {service.name: service.kept_status for service in SERVICES}
    )
