"""Select a subset of files, using predicate pushdown to avoid opening the rest."""

from pyspark.sql import DataFrame

from tillroll.frames import broadcast_if_small
from tillroll.sources.layout import FILE_KEY
from tillroll.storage import checkpoint

# Maximum number of file IDs in an IN filter. Larger selections use a range filter.
LISTED_IDS = 10_000


class FileSelection:
    """The files whose ``FILE_KEY`` is in ``keys``. Creating an instance triggers Spark jobs."""

    def __init__(self, keys: DataFrame):
        keys = checkpoint(keys.select(*FILE_KEY))
        count, min_id, max_id = keys.selectExpr(
            "count(*)", "min(file_id)", "max(file_id)"
        ).first()
        self._keys = broadcast_if_small(keys, count)
        self._condition = f"file_id BETWEEN {min_id} AND {max_id}"
        if count <= LISTED_IDS:
            ids = ", ".join(str(key.file_id) for key in keys.collect())
            self._condition = f"file_id IN ({ids})" if ids else "false"

    def prune(self, df: DataFrame) -> DataFrame:
        """Apply a filter that is pushed down to the scan but may also keep unselected files."""
        return df.where(self._condition)

    def match(self, df: DataFrame) -> DataFrame:
        """Keep exactly the rows of the selected files, using a semi join after the scan."""
        return df.join(self._keys, list(FILE_KEY), "left_semi")
