"""Detect credentials in text and filter out false positives with a random forest.

A high-recall regex extracts candidates. The forest scores each one by its length, character transitions,
dictionary word coverage, file path and surrounding keywords. It is trained on labelled findings and
compiled to SQL, so a scan uses only built-in Spark functions. The scan requires no shuffle, so no
credential is written to an executor's disk.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    right,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from tallystar.llm.documents import sanitized_text
from tallystar.llm.forest import bounded_sample, fit_forest
from tallystar.sources.storage import materialize_and_count

# Matches an assigned value of 8+ characters, or any run of 16+ Base64 or Base64URL characters.
CANDIDATE_PATTERN = (
    r"""(?<![\p{L}\p{N}+/_-])(?:(?<=[=:] ?["']?)(?!//)[^\s"',;<>()=]{8,}+"""
    r"|[A-Za-z0-9+/_-]{16,}+(?![\p{L}\p{N}]))={0,2}"
)

# Number of characters on each side of a candidate to search for keywords.
CONTEXT_CHARS = 40

# Minimum and maximum length of a dictionary word.
_SHORTEST, _LONGEST = 3, 8

# Keywords that indicate a credential, a benign identifier and a placeholder value, respectively.
_SECRET_KEYWORD_PATTERN = r"(?i)api.?key|access.?key|private.?key|auth|bearer|credential|passw|pwd|secret|token"
_BENIGN_KEYWORD_PATTERN = r"(?i)checksum|commit|digest|etag|hash|integrity|md5|revision|sha-?\d|uuid|(?<![a-z])id\b"
_PLACEHOLDER_PATTERN = (
    r"(?i)change.?me|dummy|example|fake|placeholder|redacted|sample|xxxx|your"
)

# Path components of files that rarely contain live credentials, and of files that often do.
_BENIGN_PATH_PATTERN = r"(?i)(?<![a-z])(docs?|examples?|fixtures?|lock|md|readme|samples?|spec|tests?)(?![a-z])"
_CONFIG_PATH_PATTERN = r"(?i)(?<![a-z])(conf|config|credentials|deploy|env|ini|properties|secrets?|settings|ya?ml)(?![a-z])"


@dataclass(frozen=True)
class TrainingConfig:
    """Random forest settings. Training uses at most ``max_findings`` labelled findings, sampled by a seeded hash."""

    max_findings: int = 20_000
    trees: int = 25
    depth: int = 7
    seed: int = 0


@dataclass(frozen=True)
class SecretModel:
    """The dictionary used for feature extraction, and the trained forest as a SQL expression over the features."""

    dictionary: tuple[str, ...]
    score_sql: str


def build_corpus_dictionary(docs: DataFrame, size: int = 5000) -> tuple[str, ...]:
    """Return the corpus's ``size`` most frequent words of three to eight ASCII letters, lowercased."""
    pattern = lit(
        rf"(?<![\p{{L}}\p{{N}}])[A-Za-z]{{{_SHORTEST},{_LONGEST}}}+(?![\p{{L}}\p{{N}}])"
    )
    words = docs.select(
        explode(regexp_extract_all(sanitized_text(), pattern, 0)).alias("word")
    )
    top_words = (
        words.groupBy(lower("word").alias("word"))
        .count()
        .orderBy(desc("count"), "word")
        .limit(size)
    )
    return tuple(row.word for row in top_words.collect())


def _prefix_sums(values: Column) -> Column:
    """Compute an array's inclusive prefix sums in O(log n) passes by doubling the stride on each pass."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    strides = lit([1 << power for power in range(31)])
    return aggregate(
        strides,
        values,
        lambda sums, stride: when(
            stride < F.size(sums), add_shifted(sums, stride)
        ).otherwise(sums),
    )


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract each ``candidate`` with its ``doc_id``, ``path``, ``start`` character offset and context.

    The ``before`` and ``after`` context stops at the adjacent candidate. Null or empty text has no candidates.
    """
    parts = docs.select("doc_id", "path", sanitized_text()).withColumns(
        {
            "found": regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
            "gaps": split("text", CANDIDATE_PATTERN),
        }
    )
    before, after = (F.slice("gaps", start, F.size("found")) for start in (1, 2))
    ends = _prefix_sums(
        zip_with(
            before,
            "found",
            lambda gap, match: (F.length(gap) + F.length(match)).cast("long"),
        )
    )
    zipped = arrays_zip(
        "found", ends.alias("end"), before.alias("before"), after.alias("after")
    )
    return parts.select("doc_id", "path", inline(zipped)).select(
        "doc_id",
        "path",
        (col("end") - F.length("found")).alias("start"),
        col("found").alias("candidate"),
        right("before", lit(CONTEXT_CHARS)).alias("before"),
        left("after", lit(CONTEXT_CHARS)).alias("after"),
    )


def _with_features(
    findings: DataFrame, dictionary: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return each row as a ``finding`` struct with feature columns, plus their names. Null text counts as empty."""
    candidate, path, before, after = (
        coalesce(f"finding.{name}", lit(""))
        for name in ("candidate", "path", "before", "after")
    )
    length = greatest(F.length(candidate), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    # Only ASCII alphabetic words can match, and those are safe to interpolate into SQL.
    words_sql = (
        ", ".join(
            f"'{word.lower()}'"
            for word in dictionary
            if word.isascii() and word.isalpha()
        )
        or "''"
    )
    longest_match_lengths = expr(
        f"transform(regexp_extract_all(lower(nvl(finding.candidate, '')), '(?=([a-z]{{0,{_LONGEST}}})).', 1),"
        f" letters -> aggregate(sequence({_SHORTEST}, {_LONGEST}), 0,"
        f" (longest, n) -> if(n <= length(letters) AND left(letters, n) IN ({words_sql}), n, longest)))"
    )

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining = greatest(acc["reach"] - 1, match_length)
        return struct(
            remaining.alias("reach"),
            (acc["covered"] + (remaining > 0).cast("int")).alias("covered"),
        )

    covered = aggregate(
        longest_match_lengths, expr("struct(0 AS reach, 0 AS covered)"), update_coverage
    )["covered"]
    features = {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "digit_changes": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_changes": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_changes": match_ratio(
            "[A-Za-z0-9](?=[^A-Za-z0-9])|[^A-Za-z0-9](?=[A-Za-z0-9])"
        ),
        "vowel_changes": match_ratio(
            "(?i)[aeiouy](?=[a-z&&[^aeiouy]])|[a-z&&[^aeiouy]](?=[aeiouy])"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": covered / length,
        "harmless_path": path.rlike(_BENIGN_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_word_before": before.rlike(_SECRET_KEYWORD_PATTERN),
        "harmless_word_before": before.rlike(_BENIGN_KEYWORD_PATTERN),
        "stand_in_word": concat_ws(
            " ", candidate, substring_index(after, " ", 3)
        ).rlike(_PLACEHOLDER_PATTERN),
    }
    nested_df = findings.select(struct("*").alias("finding"))
    return nested_df.withColumns(
        {name: value.cast("double") for name, value in features.items()}
    ), list(features)


def fit_secret_model(
    labelled_df: DataFrame,
    dictionary: Sequence[str],
    config: TrainingConfig = TrainingConfig(),
) -> SecretModel:
    """Train a model on findings with ``candidate``, ``path``, ``before``, ``after`` and the label ``is_secret``.

    Unlabelled findings are ignored. If none remain, there are no known false positives and every candidate scores 1.
    """
    findings = labelled_df.select(
        "candidate", "path", "before", "after", "is_secret"
    ).filter("is_secret IS NOT NULL")
    sample = bounded_sample(
        findings, config.max_findings, findings.columns, config.seed
    )
    train_df, feature_cols = _with_features(sample, dictionary)
    train_df = train_df.select(
        col("finding.is_secret").cast("double").alias("label"), *feature_cols
    )
    train_df, row_count = materialize_and_count(train_df, "labelled-findings")
    score_sql = (
        fit_forest(train_df, feature_cols, config.trees, config.depth, config.seed)
        if row_count
        else "1D"
    )
    return SecretModel(tuple(dictionary), score_sql)


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """Set each finding's ``score`` to the predicted probability that it is a secret."""
    features_df, _ = _with_features(findings, model.dictionary)
    return features_df.select(
        col("finding").withField("score", expr(model.score_sql)).alias("row")
    ).select("row.*")


def scan_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 0.5
) -> DataFrame:
    """Return one row per candidate with its location, ``score`` and ``is_secret`` flag.

    The result contains each candidate's SHA-256 instead of its text, so it can be shared. The threshold
    is inclusive. ``docs`` must have a ``path`` column; a null path matches neither path pattern.
    Duplicate rows and rows with a null id are scanned like any other.
    """
    return score_findings(find_candidates(docs), model).select(
        "doc_id",
        "start",
        F.length("candidate").cast("long").alias("length"),
        sha2("candidate", 256).alias("candidate_sha256"),
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )
