"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
processes texts without truncation, passes other columns through regardless of their names, and
returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from closebook.llm import queries
from closebook.llm.exact_dedup import drop_exact_duplicates
from closebook.llm.jaccard_join import drop_near_duplicates
from closebook.llm.mixing import mix_sources
from closebook.llm.packing import assemble_sequences, pack_documents
from closebook.llm.quality import drop_low_quality, fit_quality_model
from closebook.llm.tokenizing import get_vocabulary_path
from closebook.session import RECOMMENDED_SETTINGS
from closebook.sources.scratch import new_scratch_path

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a k-nearest-neighbours classifier labels as low quality.

    Null and empty texts are dropped, and ties are kept. Duplicate rows get the same prediction.

    Executors are sized for small batches of text, so this first stage applies the Arrow batch size
    limit from ``build_session`` if the session has none configured.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, RECOMMENDED_SETTINGS[_BATCH_BYTES])
    model = fit_quality_model(
        docs, queries.read_training_labels(spark, sf_dir, "quality")
    )
    return drop_low_quality(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    Null text is treated as empty. Duplicate rows are collapsed; rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match if the Jaccard similarity of their five-word shingles is at least 0.8. Null and
    empty texts never match and are kept. Duplicate rows are collapsed; rows with a null id are
    dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words.

    A null source is its own group, and null or empty texts have zero words. Documents of equal size
    are ordered by a hash of their id. Duplicate rows count once; rows with a null id are dropped.
    """
    weights = queries.assign_source_weights(docs)
    return mix_sources(docs, weights, queries.MIX_SCALE, queries.MIX_MAX_EPOCHS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack its chunks, with their token ids, into sequences.

    Duplicate rows and rows with a null id are included. Null or empty text yields only the EOS
    token. Long texts are split, and ties favour the earlier chunk. Other columns are dropped.
    """
    tokenizer_path = get_vocabulary_path(queries.BYTE_TOKENIZER)
    return pack_documents(
        docs, tokenizer_path, queries.SEQUENCE_END_ID, queries.SEQUENCE_LIMITS
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_copies", remove_exact_copies),
    ("near_copies", remove_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result for the next to read.

    Returns the packed chunks. The padded training sequences are written alongside them, to
    ``sequences`` under the new directory ``output_dir``.
    """
    folder = output_dir or new_scratch_path(spark, "corpus")
    df = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, df, sf_dir).write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
    sequences = assemble_sequences(
        df, queries.SEQUENCE_LIMITS.tokens, queries.SEQUENCE_END_ID
    )
    sequences.write.parquet(f"{folder}/sequences")
    return df
