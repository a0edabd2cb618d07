"""Production settings shared by the reports and the corpus pipeline."""

from pyspark.sql import DataFrame, SparkSession

from starclean.llm.columns import is_holdout
from starclean.llm.mixing import MixPlan, plan_mix
from starclean.llm.tables import read_documents, read_labels
from starclean.llm.toxicity import ToxicityModel, fit_toxicity

TOXICITY_THRESHOLD = 0.7
HAMMING_RADIUS = 2
SHINGLE_WORDS = 3
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the one-third holdout set."""
    return fit_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).filter(~is_holdout()),
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the word count, cycling source weights 3, 1, 2 and using each document at most twice."""
    return plan_mix(docs, weights=(3, 1, 2), volume=1.5, max_repeats=2)
