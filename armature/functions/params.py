"""Lookups into the open key/value parameter set of a raw event.

Events carry their parameters either as a list of ``{key, value}`` structs
(the page-tag export) or as a map from key to the same value struct (the
connector source). Both shapes get the same lookup: the named slot
(``string_value`` or ``int_value``) of the first element with the key, NULL
when the key is missing or the parameters are NULL or empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armature.schemas import VARIANT

PARAMS = "event_params"
SESSION_KEY = "ga_session_id"


def param_from_list(params: Column, key: str, slot: str) -> Column:
    """Slot of the first list element whose key equals ``key`` exactly.

    ``get`` returns NULL past the end of the array, so a missing key gives
    NULL instead of an error under ANSI mode; a repeated key takes its first
    element in list order.
    """
    first = F.get(F.filter(params, lambda e: e["key"] == F.lit(key)), 0)
    return first["value"][slot]


def param_from_map(params: Column, key: str, slot: str) -> Column:
    """Slot of the map value under ``key``; NULL for a missing key or NULL map."""
    return F.try_element_at(params, F.lit(key))[slot]


def event_param(df: DataFrame, key: str, slot: str = "string_value", column: str = PARAMS) -> Column:
    """Parameter lookup that dispatches on the shape of ``df[column]``."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.ArrayType):
        return param_from_list(F.col(column), key, slot)
    if isinstance(dtype, T.MapType):
        return param_from_map(F.col(column), key, slot)
    if isinstance(dtype, T.StructType):
        return F.col(column)[key][slot]
    raise TypeError(f"{column} has unsupported type {dtype.simpleString()}")


def variant(df: DataFrame, key: str = VARIANT, column: str = PARAMS) -> Column:
    """The experiment arm an event carries (string slot of ``test_version``)."""
    return event_param(df, key, "string_value", column)


def url_parameter(url: Column, name: str) -> Column:
    """A query parameter of an address as written there; NULL when it is absent or empty."""
    return F.nullif(F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1), F.lit(""))


def session_id(df: DataFrame,key: str = SESSION_KEY, column: str = PARAMS) -> Column:
    """The session id of an event: the integer slot only, never a digit string."""
    return event_param(df, key, "int_value", column)
