"""Pack UUIDs into 16 bytes to reduce shuffle size, since their 36 random characters do not compress."""

from __future__ import annotations

from collections.abc import Callable, Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.schemas import is_uuid_column

# Catalogue IDs have low cardinality, so they already compress well.
_PACKING_EXCLUDED_COLUMNS = ("product_id", "manufacturer_id")

_CANONICAL_UUID_PATTERN = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
)
_UUID_BYTES = 16
_GROUP_BOUNDS = (0, 4, 6, 8, 10, _UUID_BYTES)


def with_packed_uuids(
    df: DataFrame,
    shuffle_func: Callable[[DataFrame], DataFrame],
    keys: Collection[str] = (),
) -> DataFrame:
    """Pack UUID columns other than the shuffle ``keys``, apply ``shuffle_func``, then unpack them losslessly."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    uuid_cols = [
        name
        for name in string_cols
        if is_uuid_column(name) and name not in (*keys, *_PACKING_EXCLUDED_COLUMNS)
    ]
    if not uuid_cols:
        return shuffle_func(df)
    shuffled_df = shuffle_func(
        df.withColumns({name: _pack_uuid(name) for name in uuid_cols})
    )
    return shuffled_df.withColumns({name: _unpack_uuid(name) for name in uuid_cols})


def _pack_uuid(name: str) -> Column:
    """Encode lowercase UUIDs as 16 bytes. Pad other strings so they can be distinguished by length."""
    padded = F.concat(F.lit(" " * (_UUID_BYTES + 1)), name).cast("binary")
    return F.when(
        F.col(name).rlike(_CANONICAL_UUID_PATTERN), F.unhex(F.replace(name, F.lit("-")))
    ).otherwise(padded)


def _unpack_uuid(name: str) -> Column:
    hex_groups = ", ".join(
        f"hex(substr(`{name}`, {start + 1}, {end - start}))"
        for start, end in pairwise(_GROUP_BOUNDS)
    )
    unpadded = f"string(substr(`{name}`, {_UUID_BYTES + 2}))"
    return F.expr(
        f"IF(length(`{name}`) = {_UUID_BYTES}, lower(concat_ws('-', {hex_groups})), {unpadded})"
    )
