"""Shared corpus fixtures for the operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.llm.plain import EDGE_CASE_TEXTS

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = "id ids size score secrets leaks shard bucket version content lang_pred Decoded".split()


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """A factory for Parquet-backed DataFrames; columns default to ``doc_id`` and ``text``."""

    def create_df(rows, schema="doc_id long, text string"):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
        path = tmp_path_factory.mktemp("table") / "rows.parquet"
        pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)
        return spark.read.schema(schema).parquet(str(path))

    return create_df


@pytest.fixture(scope="session")
def odd_docs(table):
    """Edge-case documents: nulls, blanks, duplicates, very long texts and conflicting columns."""
    return table(EDGE_CASE_TEXTS).selectExpr(
        "*", *(f"'in the way' AS {name}" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="session")
def no_docs(table):
    """An empty documents DataFrame."""
    return table([])


@pytest.fixture(scope="session")
def sample_texts(larger_sample) -> dict[int, str]:
    """The texts of the larger sample, keyed by ``doc_id``."""
    documents = pq.read_table(larger_sample / "documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"], strict=True))
