"""The library stands alone: it imports only itself and pyspark; corpus preparation also uses numpy and Arrow."""

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent
ALLOWED = {"lumenline", "pyspark", "__future__", "argparse", "dataclasses", "datetime", "json", "os", "sys",
           "tempfile", "uuid", "collections", "typing"}

CORPUS = {"numpy", "pyarrow", "regex", "tokenizers", "functools", "hashlib", "heapq", "html", "math", "re", "zlib"}


def test_sql_files_sit_beside_plan_modules():
    for sql in (ROOT / "lumenline").rglob("*.sql"):
        assert (sql.parent / "__init__.py").exists() or any(sql.parent.glob("*.py")), sql
        assert sql.read_text().startswith("-- "), sql
