"""Uploaded CSV files as they land: a folder tree read into numbered raw lines.

Each file becomes its lines with the file name, a line number from 1 and the
layout (the part of the file name before the first ``_2`` date stamp, e.g.
``ad_spend_20250223_0000008.csv`` -> ``ad_spend``). The result has the shape of
the ``upload_lines`` table, so the extension check and field splitting of
``lumenline.sources.uploads`` apply unchanged. Files of any extension are read
so that refused files can be reported; the extension check decides admission.

Upload files are small documents typed by people, so each is read whole by one
task (``wholetext``) and split into lines there; line numbers therefore follow
the file exactly, which a line-split reader spread over tasks cannot promise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File names start with the layout, then an underscore and the upload date.
_LAYOUT = r"^(.*?)_[0-9]{8}(_|\.|$)"


def read_landing_zone(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """All files under ``folder`` (recursively) as (file_name, line_no, layout, line)."""
    reader = spark.read.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"), "value")
    # A final line break ends the last line; it does not open an empty one.
    body = F.regexp_replace("value", r"\r?\n$", "")
    return (files.select("file_name", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"),
                    F.regexp_extract("file_name", _LAYOUT, 1).alias("layout"), "line"))
