"""Train a toxicity classifier on labelled documents, and score a corpus in one scan."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from starlot.llm.common.tables import sample_labelled_docs, settle
from starlot.llm.common.tasks import flat_map_texts, map_text_column
from starlot.llm.toxicity.boosting import CalibratedTrees, fit_calibrated_trees
from starlot.llm.toxicity.features import FEATURE_NAMES
from starlot.llm.toxicity.lexicon import Lexicon, learn_lexicon
from starlot.sources.scratch import staging_scope


@dataclass(frozen=True)
class ToxicityModel:
    """A size-bounded lexicon and the trees trained on its features, under 1 MB in total."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, texts: list[bytes]) -> np.ndarray:
        return self.trees.probability(self.lexicon.features(texts))


@staging_scope()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> ToxicityModel:
    """Train the lexicon and calibrated trees using only text features.

    `labels` has columns `doc_id` and `label` (1 for toxic). At most `max_training_rows` labelled
    documents are used; see `sample_labelled_docs` for how null and duplicate ids are handled. If
    the sample does not contain both toxic and clean documents, the model scores every text 0.
    """
    # Deduplicate, or every rare word in a heavily duplicated toxic text would look offensive.
    sample = settle(
        sample_labelled_docs(docs, labels, max_training_rows).drop("doc_id").distinct()
    )
    lexicon = learn_lexicon(sample)

    def extract_features(
        batch: pa.RecordBatch, texts: list[bytes]
    ) -> dict[str, np.ndarray]:
        features = lexicon.features(texts, own_labels=batch["label"].to_numpy())
        feature_columns = dict(zip(FEATURE_NAMES, features.T))
        return {"draw": batch["draw"], "label": batch["label"], **feature_columns}

    schema = ", ".join(
        ["draw long", "label int", *(f"{name} double" for name in FEATURE_NAMES)]
    )
    with_sort_key = sample.select(
        xxhash64("text", "label").alias("draw"), "label", "text"
    )
    examples = (
        flat_map_texts(with_sort_key, extract_features, schema)
        .toArrow()
        .sort_by("draw")
    )
    features = np.column_stack([examples[name].to_numpy() for name in FEATURE_NAMES])
    return ToxicityModel(
        lexicon, fit_calibrated_trees(features, examples["label"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column with the probability that each row's text is toxic.

    Only the text is read, so identical texts get identical scores and other columns may be null.
    A null or empty text is scored as an all-zero feature vector.
    """
    score = map_text_column(
        docs.sparkSession, lambda texts: pa.array(model.score(texts)), "double"
    )
    return docs.withColumn("toxicity", score)
