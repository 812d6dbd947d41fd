"""Text expressions."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, trim


def normalize_name(name: Column | str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it, preserving accents.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF.
    """

    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return lower(normalize_nfc(trim(name)))
