"""Text helpers. Unicode NFKC normalisation has no Spark SQL built-in, so it runs on
whole Arrow columns."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# Normalisation never acts across this character, so strings joined by it can be normalised together.
SEPARATOR = "\0"


def nfkc(strings: pa.Array) -> pa.Array:
    """Every string in NFKC, by one call for the whole column."""
    texts = strings.fill_null("").to_pylist()
    normal = unicodedata.normalize("NFKC", SEPARATOR.join(texts)).split(SEPARATOR) if texts else []
    if len(normal) != len(texts):  # some string holds the separator itself
        normal = [unicodedata.normalize("NFKC", t) for t in texts]
    return pa.array(normal, pa.string(), mask=strings.is_null().to_numpy(zero_copy_only=False))


@arrow_udf(ArrayType(StringType()))
def nfkc_array(values: pa.Array) -> pa.Array:
    """NFKC-normalise every string of every array in the batch."""
    return pa.ListArray.from_arrays(values.offsets, nfkc(values.values), mask=values.is_null())


# Else a filter on its result would normalise every string a second time, in further Python workers.
nfkc_array = nfkc_array.asNondeterministic()


def strip_unicode_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
