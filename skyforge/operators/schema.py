"""Schema enforcement: cast named columns in place and pass every other column through.

Casting is lenient by default (``try_cast``), in line with "flag, don't drop": a value that cannot
be read becomes null instead of failing the job. Floating NaN also becomes null, so that NaN can
never pass a comparison such as ``> 0`` or win a descending sort. ``strict=True`` raises instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyforge.functions.text import parse_bool

_FLOATING = (T.DoubleType, T.FloatType)


def _is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, _FLOATING)


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def cast_column(col: Column, source: T.DataType, target: str, strict: bool = False) -> Column:
    """One column cast with the library's rules (NaN to null; integers via double; Booleans from text)."""
    target_type = T._parse_datatype_string(target) if isinstance(target, str) else target
    if isinstance(target_type, T.BooleanType):
        if isinstance(source, T.BooleanType):
            return col
        return parse_bool(col)
    if _is_floating(target_type):
        out = col.cast(target_type) if strict else col.try_cast(target_type)
        return nan_to_null(out)
    if isinstance(target_type, T.IntegralType):
        # Go through double so that text such as '3.0' is read, and NaN becomes null.
        as_double = col.cast("double") if strict else col.try_cast("double")
        as_double = nan_to_null(as_double)
        return as_double.cast(target_type) if strict else as_double.try_cast(target_type)
    if isinstance(target_type, T.StringType):
        if _is_floating(source):
            return nan_to_null(col).cast("string")
        return col.cast("string")
    return col.cast(target_type) if strict else col.try_cast(target_type)


def enforce_schema(df: DataFrame, types: dict[str, str], strict: bool = False,
                   nan_to_null_everywhere: bool = True) -> DataFrame:
    """Cast the named columns in place (one projection); other columns pass through unchanged,
    except that NaN in any other floating column also becomes null when ``nan_to_null_everywhere``."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in types if c not in fields]
    if missing:
        raise ValueError(f"columns to type are missing from the input: {missing}")
    out = {}
    for name, dt in fields.items():
        if name in types:
            out[name] = cast_column(F.col(name), dt, types[name], strict)
        elif nan_to_null_everywhere and _is_floating(dt):
            out[name] = nan_to_null(F.col(name))
    return df.withColumns(out) if out else df
