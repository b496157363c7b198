"""Strict reading of JSON values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def whole_document(value: Column, schema: StructType) -> Column:
    """``value`` parsed by ``schema``; NULL unless it is exactly one JSON document.

    A plain parse takes the first document and drops whatever follows.  So the value is read as the only
    element of an array and again as the only member of an object: text that closes one of them leaves the other open.
    """
    array = F.from_json(F.concat(F.lit("["), value, F.lit("]")), ArrayType(schema), {"allowSingleQuotes": "false"})
    member = F.json_object_keys(F.concat(F.lit('{"x":'), value, F.lit("}")))
    return F.when((F.size(array) == 1) & member.isNotNull(), F.try_element_at(array, F.lit(1)))
