"""Write report documents as strict JSON Lines: undefined numbers are ``null``, never ``NaN``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillroll.frames import column
from tillroll.storage import new_output_path

REPORT_FOLDER = "sales_report"


def write_report(
    documents_df: DataFrame, output_dir: str, omit_null_sections: bool = False
) -> DataFrame:
    """Write a new ``sales_report`` in ``output_dir`` and read it back as a DataFrame.

    Nulls are written explicitly. With ``omit_null_sections``, null top-level sections are omitted,
    which distinguishes a column missing from the source file from one that has no values.
    """
    path = new_output_path(documents_df.sparkSession, output_dir, REPORT_FOLDER)
    schema = documents_df.schema
    if omit_null_sections:
        # ignoreNullFields applies at every nesting level, except inside variant values.
        nested_cols = [
            f.name for f in schema if isinstance(f.dataType, (ArrayType, StructType))
        ]
        documents_df = documents_df.withColumns(
            {n: F.to_variant_object(column(n)) for n in nested_cols}
        )
    documents_df.write.json(path, ignoreNullFields=omit_null_sections)
    return documents_df.sparkSession.read.json(path, schema, mode="FAILFAST")
