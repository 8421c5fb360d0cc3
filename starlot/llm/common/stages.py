"""Run a corpus pipeline in little scratch space, resuming after the last completed stage."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starlot.llm.common.tables import freeing_shuffle_files
from starlot.sources.files import StoragePath, TemporaryFolder
from starlot.sources.scratch import create_workspace, staging_scope

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    docs: DataFrame,
    stages: Sequence[Stage],
    data_dir: str,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order, writing each output as Parquet for the next stage to read.

    Once a stage is written, its staging tables and the previous output are deleted, so at most two
    outputs are stored at a time. Each completed stage writes a `<name>.json` marker with its row
    count (`rows`) to `checkpoint_dir`. A later call with the same directory resumes after the last
    completed stage and does not delete the output it resumes from. The inputs must not change
    between runs; a different `data_dir` raises ValueError. Without `checkpoint_dir`, the output is
    kept until the application ends.
    """
    spark = docs.sparkSession
    root = StoragePath.of(spark, checkpoint_dir or create_workspace(spark).root)
    source = StoragePath.of(spark, data_dir).location
    markers = [root / f"{name}.json" for name, _ in stages]
    num_completed = max(
        (i for i, path in enumerate(markers, 1) if path.exists()), default=0
    )
    if num_completed:
        state = json.loads(markers[num_completed - 1].read_text())
        if state["source"] != source:
            raise ValueError(
                f"{root.location} holds the progress of a run over {state['source']}"
            )
        docs = spark.read.parquet(state["result"])

    previous_output_dir = None
    for (name, apply_stage), marker in zip(
        stages[num_completed:], markers[num_completed:]
    ):
        output_dir = TemporaryFolder(root, name)
        with staging_scope():
            output_df = apply_stage(spark, docs, data_dir)
            with freeing_shuffle_files(spark):
                output_df.write.parquet(output_dir.location)
        docs = spark.read.schema(output_df.schema).parquet(output_dir.location)
        num_rows = docs.count()
        marker.create_text(
            json.dumps(
                {"source": source, "result": output_dir.location, "rows": num_rows}
            )
        )
        log.info("%s left %d rows", name, num_rows)
        if previous_output_dir is not None:
            previous_output_dir.remove()
        previous_output_dir = output_dir
    return docs
