"""Reference data for regions, brands and labels.

These three lookup tables are maintained by hand and do not grow with data volume. They are
collected once, subject to a row limit, and inlined into query plans as literals. This avoids
skewed joins on low-cardinality keys.
"""

import re
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row

from cratewise.functions.columns import ColumnOrName
from cratewise.functions.lookups import map_lookup
from cratewise.sources.schemas import BRANDS, LABELS, REGIONS

MAX_VOCABULARY_ROWS = 10_000

_BOX_EDGES = ("lat_min", "lat_max", "lon_min", "lon_max")


class Configuration:
    """Sorted lookup tables, each loaded by name through ``table`` on first access."""

    def __init__(self, table: Callable[[str], DataFrame]) -> None:
        self.table = table

    @cached_property
    def regions(self) -> list[Row]:
        """The region records, sorted by region number."""
        return _read_vocabulary(self.table(REGIONS), "region_no", "region")

    @property
    def region_names(self) -> list[str]:
        """The region names, sorted by region number."""
        return [row.region for row in self.regions]

    @property
    def default_region(self) -> str:
        """The lowest-numbered region, used as the fallback for unknown regions."""
        return self.regions[0].region

    @property
    def prefix_pattern(self) -> str:
        """A regex capture group that matches the ID prefix of any region."""
        return "(" + "|".join(re.escape(row.prefix) for row in self.regions) + ")"

    def by_region(self, field: str) -> dict[str, object]:
        """Return a mapping from region name to the value of ``field``."""
        return {row.region: row.asDict(recursive=True)[field] for row in self.regions}

    def box_of(self, region: ColumnOrName) -> Column:
        """Return the region's bounding box, or null if the region is not configured."""
        boxes = {
            row.region: {edge: row[edge] for edge in _BOX_EDGES} for row in self.regions
        }
        fields = ",".join(f"{edge}:double" for edge in _BOX_EDGES)
        return map_lookup(region, boxes, f"struct<{fields}>")

    def places_of(self, region: ColumnOrName) -> Column:
        """Return the region's ordered array of places, or null if the region is not configured."""
        places_type = "array<struct<department:string,city:string>>"
        return map_lookup(region, self.by_region("places"), places_type)

    @property
    def brand_names(self) -> list[str]:
        """The brand names, sorted by code point."""
        return [row.brand for row in self._brands]

    @property
    def brand_categories(self) -> dict[str, str]:
        """The category of each brand."""
        return {row.brand: row.category for row in self._brands}

    @property
    def brand_weights(self) -> dict[str, float]:
        """The sampling weight of each brand in synthetic data."""
        return {row.brand: row.weight for row in self._brands}

    def labels(self, kind: str) -> list[str]:
        """Return the labels for ``kind``: ``dc_type``, ``channel``, ``category`` or ``promo_name``."""
        return list(self.label_weights(kind))

    def label_weights(self, kind: str) -> dict[str, float]:
        """Return the sampling weight in synthetic data for each label of the given kind."""
        return {row.label: row.weight for row in self._labels if row.kind == kind}

    @cached_property
    def _brands(self) -> list[Row]:
        return _read_vocabulary(self.table(BRANDS), "brand")

    @cached_property
    def _labels(self) -> list[Row]:
        return _read_vocabulary(self.table(LABELS), "label")


def _read_vocabulary(table: DataFrame, *sort_columns: str) -> list[Row]:
    rows = table.take(MAX_VOCABULARY_ROWS + 1)
    if len(rows) > MAX_VOCABULARY_ROWS:
        raise ValueError(
            f"the {table.columns[0]} vocabulary has more than {MAX_VOCABULARY_ROWS:,} rows"
        )
    return sorted(rows, key=lambda row: [row[name] for name in sort_columns])
