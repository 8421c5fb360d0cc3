"""Check that each corpus job with equivalent SQL matches that query on the columns it selects."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starlot.llm import jobs
from starlot.plans import get_equivalent_sql
from tests.llm.corpus import EDGE_CASE_TEXTS

TABLES = ("documents", "labels", "benchmark", "pages")
JOBS = [
    jobs.quality_rules,
    jobs.jaccard_components,
    jobs.source_mix,
    jobs.language_model_scores,
    jobs.url_verdicts,
    jobs.benchmark_contamination,
]


@pytest.fixture(scope="module")
def data_dir(data_dirs, tmp_path_factory):
    """Write the generated tables with edge-case rows appended and return their directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS, -99)
        ],
        "labels": [{"doc_id": -99}],
        "benchmark": [{"item_id": -1}, {"item_id": 1000, "text": "WORD."}],
        "pages": [{"page_id": -1}, {"page_id": -2, "url": "HTTP://EXAMPLE.ORG/en/1#x"}],
    }
    for name in TABLES:
        base_table = pq.read_table(Path(data_dirs["generated"], f"{name}.parquet"))
        edge_case_table = pa.Table.from_pylist(edge_case_rows[name], base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_equivalent_sql(spark, data_dir, job):
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(get_equivalent_sql(job))
    actual = job(spark, data_dir).select(*expected.columns).collect()
    for row, expected_row in zip(
        sorted(actual), sorted(expected.fetchall()), strict=True
    ):
        approx_row = [
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(row) == approx_row
