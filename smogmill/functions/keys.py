"""Surrogate keys for the star schema.

Each key is a pure function of its source columns, so facts need no dimension lookup and keys are
stable across refreshes. The two join keys are encodings rather than hashes, so distinct timestamps
and distinct in-range coordinates never collide, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, shiftleft, when, xxhash64

from smogmill.functions import clock, geo
from smogmill.schema import COORDINATES, TIME

_SIGN_BIT = -(2**63)


def date_key(time_column: str = TIME) -> Column:
    """Return the surrogate key for a snapshot time. Keys sort chronologically."""
    return clock.epoch_micros(time_column)


def location_key(key_columns: Sequence[str] = COORDINATES) -> Column:
    """Return the non-null surrogate key for a location.

    By default it depends only on the coordinates, so renamed and co-located stations share a key.
    Pass all six location columns to get a separate (hashed) key for each name.
    """
    if tuple(key_columns) != COORDINATES:
        return row_hash(key_columns)
    lat_index, lon_index = (
        coalesce(quantized + 1, lit(0)) for quantized in geo.quantize_coordinates()
    )
    # Out-of-range coordinates do not fit the encoding, so they are hashed to negative keys.
    return when(
        ~geo.coordinates_in_range(), row_hash(COORDINATES).bitwiseOR(_SIGN_BIT)
    ).otherwise(shiftleft(lat_index, 32).bitwiseOR(lon_index))


def fact_key(date_fk: Column, location_fk: Column) -> Column:
    """Return a 64-bit hash of both foreign keys. Not unique when stations share a location key."""
    return xxhash64(date_fk, location_fk)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-safe 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so (x, null) and (null, x) would collide without the null flags.
    return xxhash64(*(part for name in columns for part in (isnull(name), col(name))))
