"""Detect credentials in text, using a random forest to filter out false positives.

A broad regex extracts candidates. The forest scores each one on its characters, its document path
and its surrounding context. The model is trained with MLlib and then compiled to plain SQL
expressions, so a scan runs no Python on the executors.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    inline,
    lit,
    regexp_count,
    regexp_like,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    xxhash64,
)

from closebook.llm.documents import bounded_sample
from closebook.sources.scratch import materialize, new_scratch_path

CONTEXT_CHARS = 40

# Words that are common in placeholders and identifiers but not in random strings.
DICTIONARY = """
    access account admin application array auth buffer build cache change check class client
    config connection content context controller count create data default delete demo dummy error
    event example factory false field file function handler header here host index input insert
    item key list load local login manager message method model name none null number object output
    pass path placeholder private public read redacted replace request response result sample
    secret server service session string table test text this time token true type update user
    value version word write xxx your
""".split()
# Keywords that indicate a password, any credential, and a benign identifier, respectively.
PASSWORD_KEYWORDS = "password passwd passphrase pass pwd".split()
SECRET_KEYWORDS = (
    PASSWORD_KEYWORDS + "secret token key credential credentials bearer auth".split()
)
BENIGN_KEYWORDS = """
    commit sha md5 hash checksum digest integrity etag uuid id version example sample class href src
    file name path url
""".split()
# Token prefixes used by well-known issuers.
ISSUER_PREFIXES = """
    AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk_live_ xoxb- xoxp-
""".split()
# Path components that suggest production settings and mock data, respectively.
PRODUCTION_PATH_PARTS = (
    "env config conf settings secrets credentials deploy prod".split()
)
MOCK_PATH_PARTS = (
    "test tests spec fixtures mock example examples docs readme lock".split()
)

_VALUE = r"""[^\s"'=,;]{6,}+={0,2}"""
_ASSIGNED_VALUE = rf"""(?<=\w["']?(?: ?= ?["']?|: ?["'])){_VALUE}"""
_PASSWORD_IN_URL = r"""(?<=\w:)(?<=://\w{1,32}:)[^\s"':/@]{6,}+(?=@)"""
_LONG_NON_WORD = (
    r"(?<![+/-])(?=.[a-z]*+[A-Z0-9_+/-])[\w+/-]{16,}+(?:={1,2}(?![\w\"']))?"
)
# A candidate either follows one of four delimiters or is a long token. Checking this first skips
# the lookbehinds at most positions and keeps the search linear.
_CANDIDATE_START = r"""(?<!\w)(?:(?<=[=:"'])|(?<== )|(?=[\w+/-]{16}))"""
# After a name containing a secret keyword, quotes are optional and any horizontal whitespace may
# surround the operator. A lookbehind cannot span that, so the prefix is captured as group 1. URLs
# are skipped so that an embedded password can still be matched.
_SECRET_NAME = (
    rf"""(?<=(?i:{"|".join(SECRET_KEYWORDS)})[\w.-]{{0,{CONTEXT_CHARS}}}["']?)"""
)
_ASSIGNMENT_OPERATOR = (
    rf"""(?=[\h:=])(?<=[\w"'])(?=\h*+[:=]){_SECRET_NAME}\h*+(?::=|=>|[:=])"""
)
# A command-line option ending in a secret keyword needs no assignment operator.
_CLI_OPTION = rf"""(?=\h++[^\s:=-]\S{{5}})(?<=(?i:{"|".join(SECRET_KEYWORDS)}))(?<=--[\w-]{{1,40}})"""
_VALUE_PREFIX = rf"""((?:{_ASSIGNMENT_OPERATOR}|{_CLI_OPTION})\h*+["']?)"""
_KEYWORD_VALUE = (
    rf"{_VALUE_PREFIX}(?!(?:[\w+.-]++:){{0,2}}(?<=:)//)({_PASSWORD_IN_URL}|{_VALUE})"
)
# The value is captured in group 2 or group 3.
CANDIDATE_PATTERN = f"{_KEYWORD_VALUE}|{_CANDIDATE_START}({_ASSIGNED_VALUE}|{_PASSWORD_IN_URL}|{_LONG_NON_WORD})"

# A template, variable, attribute or function call: a reference to a value rather than a literal.
_REFERENCE = r"^(?:\$?[<\[{].*[>\]}]|\$\w+|[a-z]+\.[\w.]+|[\w.]+\(.*)$"

FINDING_COLUMNS = ["path", "before", "value", "after"]


class SecretForest(NamedTuple):
    """A forest with one SQL expression per tree, returning the fraction of secrets in the leaf."""

    trees: list[str]
    dictionary: Sequence[str]


def find_candidates(docs: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract every value matching ``CANDIDATE_PATTERN``, for manual labelling or scoring.

    Returns ``doc_id``, ``start`` (zero-based character offset), ``path``, the ``value``, and the
    context ``before`` and ``after`` it. ``before`` extends into the previous match, because a long
    name is itself a candidate.

    Null text has no matches and a null path becomes empty. Rows with a null id are included, and
    matches from duplicate rows are deduplicated. Each text is scanned once, in full, in linear
    time. U+0000 is treated as U+0001. Other columns are ignored; empty input returns no rows.
    """
    # Splitting on the NUL delimiters yields a gap, prefix and value per match, then a final gap.
    text = replace("text", lit("\0"), lit("\1"))
    parts = split(regexp_replace(text, CANDIDATE_PATTERN, "\0$1\0$2$3\0"), "\0").alias(
        "parts"
    )
    # Inlining a single-element array stops later steps from re-evaluating the regex and the hash.
    split_docs = docs.select(
        "doc_id",
        coalesce(col(path_column).cast("string"), lit("")).alias("path"),
        inline(array(struct(xxhash64("text").alias("version"), parts))),
    )
    # Collapse alignment whitespace so it cannot push the value's name out of the context.
    prefix = r"regexp_replace(parts[n + 1], r'\h+', ' ')"
    span = f"""struct(
        length(parts[n]) + length(parts[n + 1]) AS gap_length,
        right(concat_ws('', get(parts, n - 1), parts[n], {prefix}), {CONTEXT_CHARS}) AS before,
        parts[n + 2] AS value,
        left(concat_ws('', parts[n + 3], get(parts, n + 4)), {CONTEXT_CHARS}) AS after)"""
    spans = f"transform(sequence(0, size(parts) - 2, 3), n -> {span})"
    doc_window = Window.partitionBy("doc_id", "path", "version").orderBy("pos")
    end = F.sum(col("gap_length") + F.length("value")).over(doc_window)
    return (
        split_docs.where(size("parts") > 1)
        .selectExpr("doc_id", "path", "version", f"posexplode({spans})")
        .select("doc_id", "path", "version", "pos", "col.*")
        .distinct()
        .select("doc_id", (end - F.length("value")).alias("start"), *FINDING_COLUMNS)
    )


def fit_secret_forest(
    findings: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 24,
    max_depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
    model_path: str | None = None,
) -> SecretForest:
    """Train a forest on :func:`find_candidates` rows labelled with a boolean ``is_secret``.

    Uses a hash-based sample of at most ``max_examples`` distinct findings, ignoring null labels.
    With no labelled findings, the forest has no trees and classifies every candidate as a secret.
    The MLlib model is also saved, to the new directory ``model_path`` if provided.
    """
    features = candidate_features(dictionary)
    labelled = findings.select(
        *FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    labelled = (
        labelled.where("label IS NOT NULL").fillna("", FINDING_COLUMNS).distinct()
    )
    sample = bounded_sample(labelled, max_examples, *FINDING_COLUMNS).withColumns(
        features
    )
    sample = materialize(sample.drop(*FINDING_COLUMNS))
    if sample.isEmpty():
        return SecretForest([], dictionary)
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        minInstancesPerNode=2,
        maxMemoryInMB=64,
        seed=seed,
    ).setFeatureSubsetStrategy("0.5")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    path = model_path or new_scratch_path(findings.sparkSession, "secret-forest")
    classifier.fit(assembler.transform(sample)).save(path)
    nodes_df = findings.sparkSession.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.*"
    )
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)!r}d"
        name = list(features)[node.split.featureIndex]
        left = node_to_sql(tree_id, node.leftChild)
        right = node_to_sql(tree_id, node.rightChild)
        return f"if({name} <= {node.split.leftCategoriesOrThreshold[0]!r}d, {left}, {right})"

    return SecretForest(
        [node_to_sql(tree_id, 0) for tree_id in range(n_trees)], dictionary
    )


def scan_secrets(
    docs: DataFrame, forest: SecretForest, path_column: str = "source"
) -> DataFrame:
    """Score every :func:`find_candidates` row, omitting the raw values from the output.

    Returns ``doc_id``, ``start``, ``length``, ``value_sha256``, the forest's mean ``score``, and
    ``is_secret``, which is true when the score is at least 0.5.
    """
    features = candidate_features(forest.dictionary)
    features_df = find_candidates(docs, path_column).withColumns(features)
    votes = [expr(tree) for tree in forest.trees] or [lit(1.0)]
    score = aggregate(array(votes), lit(0.0), lambda acc, vote: acc + vote) / len(votes)
    return features_df.select(
        "doc_id",
        "start",
        F.length("value").cast("bigint").alias("length"),
        sha2("value", 256).alias("value_sha256"),
        score.alias("score"),
    ).withColumn("is_secret", col("score") >= 0.5)


def candidate_features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Return the model's feature expressions for :func:`find_candidates` rows, keyed by name."""
    value = col("value")
    length = greatest(F.length("value"), lit(1))

    def rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def coverage(pattern: str) -> Column:
        return (F.length(value) - F.length(regexp_replace(value, pattern, ""))) / length

    def any_of(words: Sequence[str]) -> str:
        return f"(?i:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"

    def matches(column: str | Column, pattern: str) -> Column:
        return regexp_like(column, lit(pattern)).cast("double")

    def has_keyword(
        column: str, words: Sequence[str], suffix: str = "(?![a-zA-Z])"
    ) -> Column:
        word_start = "(?:(?<![a-zA-Z])|(?<=[a-z])(?=[A-Z]))"
        return matches(column, word_start + any_of(words) + suffix)

    last_word_suffix = r"[^a-zA-Z]*$"
    return {
        "n_chars": length.cast("double"),
        "class_transitions": rate(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        "vowel_transitions": rate(
            r"(?i)[aeiouy](?=[a-z&&[^aeiouy]])|[a-z&&[^aeiouy]](?=[aeiouy])"
        ),
        "repeats": rate(r"(.)(?=\1)"),
        "digits": coverage(r"[0-9]+"),
        "capitals": coverage(r"[A-Z]+"),
        "hex_digits": coverage(r"[0-9a-fA-F]+"),
        "signs": coverage(r"[^0-9a-zA-Z]+"),
        "dictionary_coverage": coverage(any_of(dictionary)),
        "live_path": has_keyword("path", PRODUCTION_PATH_PARTS),
        "mock_path": has_keyword("path", MOCK_PATH_PARTS),
        "secret_cue_last": has_keyword("before", SECRET_KEYWORDS, last_word_suffix),
        "secret_cue_before": has_keyword("before", SECRET_KEYWORDS),
        "harmless_cue_last": has_keyword("before", BENIGN_KEYWORDS, last_word_suffix),
        "harmless_cue_after": has_keyword("after", BENIGN_KEYWORDS),
        "assigned": matches("before", r"""[=:>] ?["']?$"""),
        "password_cue_last": has_keyword("before", PASSWORD_KEYWORDS, last_word_suffix),
        "secret_cue_in_name": has_keyword(
            "before", SECRET_KEYWORDS, r"[\w.-]*\W{1,6}\z"
        ),
        "issued": matches("value", f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        "is_reference": matches("value", _REFERENCE),
        "in_address": matches(
            concat("before", "value"), r"(?://|www\.|\.[a-z]{2,3}/)\S*\z"
        ),
        "is_login": matches("before", r"://\w+:\z"),
        "is_file_name": matches(
            concat("value", "after"), r"^[\w/-]+\.[a-zA-Z]\w{1,3}\b"
        ),
        "in_markup": matches("before", r"<\w[^>]*\z"),
    }
