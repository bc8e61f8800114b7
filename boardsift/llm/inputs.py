"""Load input tables and locate tokenizer vocabularies for the built-in corpus queries."""

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from boardsift.sources.paths import SharedPath

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
_BYTES_PER_CORE = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str, id_col: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, repartitioning small inputs to use all cores."""
    return repartition_small_scan(
        spark.read.parquet(f"{folder}/{name}.parquet"), id_col
    )


def repartition_small_scan(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a scan of a few small files, which might run as a single task. Larger scans are unchanged."""
    files = df.inputFiles()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_sizes = (SharedPath(df.sparkSession, unquote(file)).size() for file in files)
    is_small = (
        0 < 2 * len(files) <= num_cores
        and sum(file_sizes) <= num_cores * _BYTES_PER_CORE
    )
    return df.repartition(num_cores, id_col) if is_small else df


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
