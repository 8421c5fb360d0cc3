import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from starlot.llm.common.stages import run_stages
from starlot.sources.scratch import stage
from tests.llm.corpus import documents


def without(doc_id):
    return f"without_{doc_id}", lambda spark, docs, data_dir: docs.filter(
        docs.doc_id != doc_id
    )


def failing(spark, docs, data_dir):
    raise ConnectionError


def ids(docs):
    return sorted(row.doc_id for row in docs.collect())


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [(doc_id, None) for doc_id in range(4)])


def test_run_resumes_after_last_completed_stage(docs, tmp_path):
    stages = [without(0), without(1), without(2)]
    checkpoint_dir = str(tmp_path)
    failing_stages = [(name, failing) for name, _ in stages]
    with pytest.raises(ConnectionError):
        run_stages(docs, stages[:2] + failing_stages[2:], "/corpus", checkpoint_dir)
    assert ids(
        run_stages(docs, failing_stages[:2] + stages[2:], "/corpus", checkpoint_dir)
    ) == [3]
    assert ids(run_stages(docs, failing_stages, "/corpus", checkpoint_dir)) == [3]

    checkpoint_files = sorted(tmp_path.glob("without*.json"))
    assert [json.loads(path.read_text())["rows"] for path in checkpoint_files] == [
        3,
        2,
        1,
    ]
    assert len(list(tmp_path.glob("without_1-*"))) == 1
    with pytest.raises(ValueError, match="/corpus"):
        run_stages(docs, stages, "/another", checkpoint_dir)


def test_deletes_scratch_tables_and_intermediate_outputs_but_preserves_input(
    docs, tmp_path
):
    scratch_files = []

    def stage_and_record_files(spark, df, data_dir):
        staged_df = stage(df)
        scratch_files.extend(Path(urlparse(uri).path) for uri in staged_df.inputFiles())
        return staged_df

    result_df = run_stages(
        docs,
        [("staging", stage_and_record_files), without(0)],
        "/corpus",
        str(tmp_path),
    )
    assert ids(result_df) == [1, 2, 3] and ids(docs) == [0, 1, 2, 3]
    assert scratch_files and not any(map(Path.exists, scratch_files))
    assert sum(map(Path.is_dir, tmp_path.iterdir())) == 1
