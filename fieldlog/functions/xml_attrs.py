"""Root attributes of XML annotation blobs.

Attribute names are open-ended, so they are returned as a map. Parsing runs
in an Arrow-batched pandas UDF over the standard XML parser: it decodes
entities and keeps values as written (``-1.000`` stays ``-1.000``). A blob
that is not well-formed gives null.
"""

from __future__ import annotations

import sys
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Executors get this module's code inside the pickled UDF, so they need no
# copy of the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def root_attributes(blob: str | None) -> dict | None:
    """Attributes of the root element of one blob, or None if malformed."""
    if blob is None:
        return None
    try:
        root = ET.fromstring(blob)
    except ET.ParseError:
        return None
    return dict(root.attrib)


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _root_attributes_udf(blobs: pd.Series) -> pd.Series:
    return blobs.map(root_attributes)


def xml_root_attributes(blob: Column) -> Column:
    """Map of the root element's attributes; null for a malformed blob."""
    return _root_attributes_udf(blob)
