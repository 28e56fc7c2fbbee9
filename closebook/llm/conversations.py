"""Convert conversations to training examples with loss computed only on assistant turns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
)

from closebook.llm.documents import sanitize_text
from closebook.operators.joins import lookup
from closebook.operators.ranking import number_rows
from closebook.sources.scratch import materialize_with_metrics

_TURN_ORDER = ["turn", "role", "text"]


def conversations_to_examples(
    turns_df: DataFrame, target_role: str = "assistant", max_turns: int = 2048
) -> DataFrame:
    """Build input for :func:`closebook.llm.packing.pack_examples`, with ``conv_id`` as ``doc_id``.

    Each turn is formatted as a newline, its ``role`` and a colon, followed by a space and its
    ``text``. Only text from ``target_role`` contributes to the loss. A conversation with more than
    ``max_turns`` rows would not fit in a sequence anyway, so it is split into multiple examples of
    consecutive turns.

    Turns are sorted by ``turn`` (nulls first), then by role and text. Exact duplicates are removed.
    A null role or text is treated as empty, text is never truncated, and rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty input produces no rows.
    """
    df = turns_df.where("conv_id IS NOT NULL").select(
        col("conv_id").alias("doc_id"), "turn", sanitize_text("role"), sanitize_text()
    )
    oversized_ids_df, metrics = materialize_with_metrics(
        df.groupBy("doc_id").count().where(col("count") > max_turns), n_rows=count("*")
    )
    df = df.distinct().withColumn("stretch", lit(0))
    if metrics["n_rows"]:
        oversized_df = lookup(
            df, oversized_ids_df, ["doc_id"], _TURN_ORDER, "semi", **metrics
        )
        df = lookup(df, oversized_ids_df, ["doc_id"], _TURN_ORDER, "anti", **metrics)
        numbered_df = number_rows(oversized_df, "doc_id", *_TURN_ORDER)
        chunked_df = numbered_df.withColumn(
            "stretch", expr(f"(row_no - 1) DIV {max_turns}")
        )
        df = df.unionByName(chunked_df.drop("row_no"))

    def format_turn(turn: Column) -> Column:
        header = concat(lit("\n"), turn["role"], lit(":")), lit(False)
        content = concat(lit(" "), turn["text"]), turn["role"] == target_role
        parts = (header, content)
        return array(
            [struct(t.alias("text"), loss.alias("bears_loss")) for t, loss in parts]
        )

    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER)))
    return (
        df.groupBy("doc_id", "stretch")
        .agg(flatten(transform(sorted_turns, format_turn)).alias("parts"))
        .drop("stretch")
    )
