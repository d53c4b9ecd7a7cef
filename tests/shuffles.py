"""What a query's plan shuffles."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def shuffled_columns(df: DataFrame) -> list[set[str]]:
    """The names of the columns that each shuffle of ``df``'s plan moves."""
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    found = re.findall(r"^\(\d+\) Exchange\n(?:Input \[\d+\]: \[(.*)\])", text, re.M)
    return [{re.sub(r"#\d+L?$", "", c) for c in columns.split(", ")} for columns in found]
