"""Predefined corpus queries over a directory with ``documents``, ``labels`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length

from closebook.llm.best_fit import pack_best_fit
from closebook.llm.collocations import mine_collocations
from closebook.llm.conversations import conversations_to_examples
from closebook.llm.embedding_dedup import link_embeddings
from closebook.llm.exact_dedup import exact_copies
from closebook.llm.jaccard_join import cluster_by_jaccard
from closebook.llm.mixing import plan_mix, source_key
from closebook.llm.packing import SequenceLimits, pack_documents, pack_examples
from closebook.llm.quality import fit_quality_model, score_quality
from closebook.llm.token_counts import count_tokens, read_piece_scores
from closebook.llm.token_records import read_token_records, write_token_records
from closebook.llm.tokenizing import ID_TYPE, get_vocabulary_path
from closebook.llm.toxicity import fit_toxicity_model, score_toxicity
from closebook.operators.ranking import number_rows
from closebook.sources.inputs import get_input_path
from closebook.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=2048, loss_tokens=2048)
# Capping examples and loss tokens per sequence keeps fine-tuning steps balanced.
CONVERSATION_LIMITS = SequenceLimits(tokens=2048, segments=8, loss_tokens=1792)
SEQUENCE_END_ID = 1
RECORD_END_ID = 0

# Weights are assigned round-robin to the sources, sorted by name.
WEIGHT_CYCLE = (3, 1, 2)
MIX_SCALE = 1.5
MIX_MAX_EPOCHS = 2.0

# For each label, the number of folds and the fold held out from training.
HELD_OUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(get_input_path(data_dir, name))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``WEIGHT_CYCLE``, in code point order with nulls last."""
    sources = number_rows(docs.select("source", source_key()).distinct(), "source_key")
    weight = lit(list(WEIGHT_CYCLE))[
        ((col("row_no") - 1) % len(WEIGHT_CYCLE)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def held_out(label: str) -> Column:
    """Return whether a row's ``doc_id`` is in the test fold for ``label``."""
    n_folds, test_fold = HELD_OUT_FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % n_folds == test_fold).alias(
        "held_out"
    )


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read the ``doc_id`` and ``label`` of the rows that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(label))
    return labels.select("doc_id", col(label).alias("label"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's most likely segmentation with a 32,000-piece vocabulary.

    The pieces come from ``PIECE_VOCABULARY``, and the probability of the piece at rank ``r`` is
    proportional to ``1 / r``.
    """
    scores = read_piece_scores(get_vocabulary_path(PIECE_VOCABULARY))
    return count_tokens(read_table(spark, data_dir), scores)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token records, then read them back and summarize each record."""
    path = new_scratch_path(spark, "token-records")
    docs = read_table(spark, data_dir)
    write_token_records(docs, path, get_vocabulary_path(BYTE_TOKENIZER), RECORD_END_ID)
    n_tokens = (octet_length("token_ids") / ID_TYPE.itemsize).cast("bigint")
    records = read_token_records(spark, path)
    return records.select("doc_id", "start", n_tokens.alias("n_tokens"), _ids_crc32())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return each piece's position."""
    tokenizer_path = get_vocabulary_path(BYTE_TOKENIZER)
    docs = read_table(spark, data_dir)
    pieces = pack_documents(docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_LIMITS)
    return pieces.select(
        "doc_id", "start", "length", _ids_crc32(), "doc_tokens", "sequence_id", "offset"
    )


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack whole conversations for instruction tuning, with loss on the assistant's turns only."""
    examples = conversations_to_examples(read_table(spark, data_dir, "conversations"))
    tokenizer_path = get_vocabulary_path(BYTE_TOKENIZER)
    pieces = pack_examples(
        examples, tokenizer_path, SEQUENCE_END_ID, CONVERSATION_LIMITS
    )
    conv_id = col("doc_id").alias("conv_id")
    return pieces.select(
        conv_id, "start", "length", "loss_tokens", _ids_crc32(), "sequence_id", "offset"
    )


def best_fit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-fit pack all documents into sequences of 4,096 tokens, splitting only longer documents."""
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER)
    pieces = pack_best_fit(
        read_table(spark, data_dir), tokenizer_path, SEQUENCE_END_ID, capacity=4096
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", _ids_crc32(), "sequence_id", "offset"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's 2,000 strongest collocations of two to four words."""
    docs = read_table(spark, data_dir)
    return mine_collocations(
        docs, min_count=30, max_words=4, covered_percent=80, top=2000
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir)
    plan = plan_mix(docs, assign_source_weights(docs), MIX_SCALE, MIX_MAX_EPOCHS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case."""
    return exact_copies(read_table(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_by_jaccard(read_table(spark, data_dir), width=3, threshold=0.9)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.95, and keep one per cluster."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by a weighted vote of its nearest labelled neighbours."""
    docs = read_table(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _with_held_out_flag(score_quality(docs, model), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a lexicon learned from the labelled documents."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_held_out_flag(score_toxicity(docs, model), "toxic")


def _with_held_out_flag(scores: DataFrame, label: str) -> DataFrame:
    return scores.select("doc_id", held_out(label), *scores.columns[1:])


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")
