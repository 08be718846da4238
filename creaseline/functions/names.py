"""Name normalization for matching across formatting differences."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def normalize_name(name_col: str) -> Column:
    """Normalize a name to lowercase Unicode NFC and remove dots and spaces.

    Spark has no Unicode normalization, so this uses a pandas UDF. Apply it to distinct names to
    limit the Python overhead.
    """

    @pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return (
            names.str.normalize("NFC").str.lower().str.replace("[. ]", "", regex=True)
        )

    return normalize(name_col)
